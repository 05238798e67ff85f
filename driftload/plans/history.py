"""The history of a snapshot that each refresh replaces: every version of a row, with the time it was valid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stamp import STAMP_COLUMN, run_timestamp
from ..sinks.tables import TableStore
from .refresh import full_refresh

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def extend_history(past: DataFrame | None, delivery: DataFrame, run_ts: datetime) -> DataFrame:
    """The history after one more delivery of the whole snapshot.

    A row that the delivery still holds stays open, one that it lacks ends at
    ``run_ts``, and a new one starts there; a changed row does both.  Rows
    match when all their columns are equal: NULL equals NULL, text compares
    exactly, and equal rows of one delivery count once.  Deliveries come in
    the order of their stamps; a repeated one changes nothing.  Periods that
    have ended pass through; only open ones are grouped with the delivery, by
    all columns, so no value gathers many rows in one task.
    """
    stamp = F.lit(run_timestamp(run_ts))
    rows = delivery.select("*", stamp.alias(VALID_FROM), F.lit(True).alias("__now"))
    if past is not None:
        still_open = past.where(F.col(VALID_TO).isNull()).drop(VALID_TO).withColumn("__now", F.lit(False))
        rows = rows.unionByName(still_open, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in (VALID_FROM, "__now")]
    periods = (
        rows.groupBy(*[F.col(quote(c)) for c in values])
        .agg(F.min(VALID_FROM).alias(VALID_FROM), F.bool_or("__now").alias("__now"))
        .where(F.col("__now") | (F.col(VALID_FROM) < stamp))
        .withColumn(VALID_TO, F.when(~F.col("__now"), stamp))
        .drop("__now")
    )
    if past is None:
        return periods
    return periods.unionByName(past.where(F.col(VALID_TO).isNotNull()), allowMissingColumns=True)


def refresh_with_history(
    store: TableStore,
    table: str,
    source: DataFrame,
    run_ts: datetime | None = None,
    downcast: bool = False,
    dataset: str | None = None,
) -> int:
    """Replace ``table`` with the source, and note in ``<table>_history`` what changed.

    The history has the table's columns without the load stamp, plus
    ``valid_from`` and ``valid_to`` (NULL while a row is current).  It is
    replaced in one step, so a failed update keeps the earlier history, and
    the same refresh can run again.  Returns the rows of the refresh.
    """
    run_ts = run_timestamp(run_ts)
    written = full_refresh(store, table, source, run_ts, downcast, dataset)
    history = f"{table}_history"
    past = store.read(history) if store.exists(history) else None
    store.replace_snapshot(history, extend_history(past, store.read(table).drop(STAMP_COLUMN), run_ts))
    return written
