"""Season loads that go on although some values do not fit: such rows go to a side table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import fold, quote
from ..functions.stamp import STAMP_COLUMN, run_timestamp
from ..functions.types import conversion_verdict, convert
from ..sinks.tables import TableStore
from .backfill import append_season
from .errors import LoadError
from .refresh import prepare_batch

MISFITS = "__misfits"


def try_convert(column: Column, batch: T.DataType, target: T.DataType, name: str) -> Column:
    """The value as the table stores it, or NULL if it does not fit; text is read as a number."""
    verdict = conversion_verdict(batch, target)
    if verdict == "error" and isinstance(batch, T.StringType) and isinstance(target, T.NumericType):
        return column.try_cast(target)
    if verdict == "cast_checked":
        return column.try_cast(target)
    if verdict == "round_half_even":
        return F.bround(column, 0).try_cast(target)
    return convert(column, batch, target, name)


def with_misfits(batch: DataFrame, target: T.StructType) -> DataFrame:
    """Adds ``__misfits``: name and text of each value that does not fit its column of ``target``, by name."""
    types = {fold(f.name): f.dataType for f in target.fields}
    found = []
    for field in sorted(batch.schema.fields, key=lambda f: f.name):
        wanted, column = types.get(fold(field.name)), F.col(quote(field.name))
        if wanted is None or conversion_verdict(field.dataType, wanted) in ("same", "null", "to_text"):
            continue
        lost = column.isNotNull() & try_convert(column, field.dataType, wanted, field.name).isNull()
        value = F.struct(F.lit(field.name).alias("name"), column.cast("string").alias("value"))
        found.append(F.when(lost, value))
    none = F.array().cast("array<struct<name: string, value: string>>")
    misfits = F.filter(F.array(*found), lambda x: x.isNotNull()) if found else none
    return batch.withColumn(MISFITS, misfits)


def backfill_with_rejects(
    store: TableStore,
    table: str,
    batches: Iterable[tuple[int, DataFrame]],
    run_ts: datetime | None = None,
    season_col: str = "season",
    rejects: str | None = None,
) -> dict[int, tuple[int, int]]:
    """Load season batches in order; rows with a value that does not fit go to ``rejects`` (``<table>_rejects``).

    The side table keeps each rejected row whole, its values as text as they
    were delivered, with the names and texts of the values at fault in
    ``bad_columns`` and ``bad_values`` and the load stamp.  Each batch is read
    once.  A season's rejects are stored before its other rows, so none is
    lost to a stop.  Returns rows loaded and rejected per season.
    """
    run_ts, aside, counts = run_timestamp(run_ts), rejects or f"{table}_rejects", {}
    for season, df in sorted(batches, key=lambda b: b[0]):
        try:
            batch = prepare_batch(df, run_ts)
            brought = dict.fromkeys(batch.columns, season)
            if not store.exists(table):
                counts[season] = store.create_seasonal(table, batch, season_col, brought, run_ts), 0
                continue
            target = store.schema(table)
            checked = store.stage(f"{table}__checked", with_misfits(batch, target))
            types = {fold(f.name): f for f in target.fields}
            fitting = [
                try_convert(F.col(quote(f.name)), f.dataType, types[fold(f.name)].dataType, f.name).alias(f.name)
                if fold(f.name) in types else F.col(quote(f.name))
                for f in batch.schema.fields
            ]
            faulty = checked.where(F.size(MISFITS) > 0).select(
                *[F.col(quote(c)) if c in (season_col, STAMP_COLUMN) else F.col(quote(c)).cast("string").alias(c) for c in batch.columns],
                F.col(f"{MISFITS}.name").alias("bad_columns"),
                F.col(f"{MISFITS}.value").alias("bad_values"),
            )
            if not faulty.isEmpty():
                if store.exists(aside):
                    store.append_evolving(aside, faulty, stamp=run_ts)
                else:
                    store.create_seasonal(aside, faulty, season_col, stamp=run_ts)
            good = checked.where(F.size(MISFITS) == 0).select(*fitting)
            loaded = append_season(store, table, good, False, None, brought, run_ts)
            counts[season] = loaded, store.staged_rows[f"{table}__checked"] - loaded
        except Exception as exc:
            raise LoadError(table, season, exc) from exc
    return counts
