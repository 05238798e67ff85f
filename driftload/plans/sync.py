"""Bringing a loaded table up to date with a whole new delivery of its source, season by season."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import quote
from ..functions.stamp import STAMP_COLUMN, run_timestamp
from ..operators.conform import conform, union_schema
from ..sinks.tables import TableStore
from .backfill import split_seasons


def _comparable(field: T.StructField) -> list[Column]:
    """Values that agree where the column's values count as equal: NULL with NULL and NaN, 0.0 with -0.0."""
    column = F.col(quote(field.name))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        column = F.nanvl(column, F.lit(None).cast(field.dataType))
        column = F.when(column == 0, F.lit(0.0).cast(field.dataType)).otherwise(column)
    elif isinstance(field.dataType, (T.MapType, T.VariantType)):
        column = F.to_json(column)
    return [column, column.isNull()]


def season_fingerprints(rows: DataFrame, season_col: str = "season") -> DataFrame:
    """One row for each season: ``season, n_rows, fingerprint``, where any change of a value changes the fingerprint.

    The order of rows does not matter, repeated rows count, and the load stamp is
    left out.  Rows are hashed where they lie and only sums are shuffled.
    """
    values = [part for field in rows.schema.fields if field.name != STAMP_COLUMN for part in _comparable(field)]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    # Sums of half hashes cannot overflow.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum(half).cast("string") for half in halves]
    return rows.groupBy(F.col(quote(season_col)).alias("season")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.concat_ws("/", *sums).alias("fingerprint")
    )


def sync_seasons(
    store: TableStore,
    table: str,
    delivery: DataFrame,
    run_ts: datetime | None = None,
    season_col: str = "season",
    downcast: bool = False,
) -> list[int | None]:
    """Replace the seasons of ``table`` whose rows differ from the delivery's; returns them.

    The delivery is the whole source.  It is read and written once; then each
    season's content is compared with the stored one's.  Only seasons that
    differ, by whatever value, are put in place, all with the stamp ``run_ts``;
    what was written for the others is deleted again.  A season that the delivery
    lacks becomes empty.  An absent table is created.
    """
    run_ts = run_timestamp(run_ts)
    split = split_seasons(store, table, delivery, run_ts, season_col, downcast)
    if not store.exists(table):
        store.define_seasonal(table, union_schema([split.schema], store.case_sensitive), season_col)
    schema = store.evolved_schema(table, split.schema)
    new = store.written_rows(split.files, schema)
    old = conform(store.read(table), schema, store.case_sensitive)
    prints = [{r.season: (r.n_rows, r.fingerprint) for r in season_fingerprints(rows, season_col).collect()} for rows in (old, new)]
    changed = [season for season in prints[0].keys() | prints[1].keys() if prints[0].get(season) != prints[1].get(season)]
    changed.sort(key=lambda season: (season is None, season or 0))
    if changed:
        store.add_columns(table, split.schema)
        store.publish(table, split.files, changed, run_ts, replace=True)
    store.discard(split.files, keep=changed)
    return changed
