"""Full refresh of a snapshot dataset: read, normalise, stamp, replace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ..functions.stamp import run_timestamp, with_load_stamp
from ..functions.storage import normalize_for_storage
from ..sinks.tables import TableStore
from .errors import LoadError


def prepare_batch(df: DataFrame, run_ts: datetime, downcast: bool = False) -> DataFrame:
    """Storage normalisation followed by the run's stamp, in one projection.

    Untyped columns stay untyped: the table they meet decides their type.
    """
    return with_load_stamp(normalize_for_storage(df, downcast, untyped_as_text=False), run_ts)


def full_refresh(
    store: TableStore,
    table: str,
    source: DataFrame,
    run_ts: datetime | None = None,
    downcast: bool = False,
    dataset: str | None = None,
) -> int:
    """Replace ``table`` with the stamped source; only this run's rows and columns remain.

    A scan, a projection and a write in one job, with no shuffle.  If the
    source fails partway, the previous table is left as it was.  Returns the
    rows written.
    """
    try:
        run_ts = run_timestamp(run_ts)
        return store.replace_snapshot(table, prepare_batch(source, run_ts, downcast), run_ts)
    except Exception as exc:
        raise LoadError(dataset or table, None, exc) from exc
