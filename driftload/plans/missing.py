"""Fill the gaps of a loaded table from a source that is a function."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import quote
from ..functions.stamp import run_timestamp
from ..sinks.tables import TableStore
from ..sources.function_source import read_function_parts
from .backfill import append_season
from .errors import LoadError
from .refresh import prepare_batch


def missing_parts(store: TableStore, table: str, due: DataFrame) -> list[tuple]:
    """The rows of ``due``, such as seasons with their weeks, that no row of the table belongs to, in order.

    Only the columns of ``due`` are read from the table.  The list has an entry
    for each part to fetch, so it grows with the calendar and not with the data.
    """
    wanted = due.distinct()
    if store.exists(table):
        held = store.read(table).select(*map(quote, due.columns)).distinct().alias("held")
        wanted = wanted.alias("due")
        same = [F.col(f"due.{quote(c)}").eqNullSafe(F.col(f"held.{quote(c)}")) for c in due.columns]
        wanted = wanted.join(held, reduce(lambda a, b: a & b, same), "left_anti")
    return [tuple(row) for row in wanted.orderBy(*map(quote, due.columns)).collect()]


def fetch_missing(
    store: TableStore,
    table: str,
    due: DataFrame,
    fetch: Callable[..., Any],
    schema: T.StructType,
    run_ts: datetime | None = None,
    season_col: str = "season",
) -> list[tuple]:
    """Fetch the due parts that the table lacks, each once through ``fetch(*part)``, and append their rows.

    Rows that the table holds stay as they are.  New rows carry the run's stamp
    and become visible together, so a failed run adds nothing and the next one
    finds the same parts missing.  A part without rows stays missing.  Returns the
    parts fetched.
    """
    run_ts = run_timestamp(run_ts)
    try:
        parts = missing_parts(store, table, due)
        if parts:
            batch = prepare_batch(read_function_parts(store.spark, fetch, schema, due.columns, parts), run_ts)
            if store.exists(table):
                append_season(store, table, batch, run_ts=run_ts)
            else:
                store.create_seasonal(table, batch, season_col, stamp=run_ts)
    except Exception as exc:
        raise LoadError(table, None, exc) from exc
    return parts
