"""Row-version operators: exact de-duplication, latest version per key, keyed upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Collapse rows that are equal in every column.

    NULL equals NULL and NaN equals NaN here (Spark normalises both in
    grouping keys); any other difference, case or spacing included, keeps
    rows apart.  Planned as a hash aggregate with map-side combining.
    """
    return df.dropDuplicates()


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Planned as an aggregate, not a window: ``max_by`` combines partially on
    the map side, so a hot key never gathers all its rows in one task.
    With ``count_as`` the number of rows per key is added as a column.
    A row without an ``order_by`` value counts as the earliest.
    Column order and values (NaN included) are kept.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(quote(c)) for c in rest])
    aggs = [F.max_by(packed, F.struct(F.col(quote(order_by)))).alias("__latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*[F.col(quote(k)) for k in keys]).agg(*aggs)
    out = [F.col(quote(c)) if c in keys else F.col("__latest." + quote(c)).alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(quote(count_as)))
    return grouped.select(*out)


def upsert_latest(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Merge ``batch`` into ``target`` by key: one row per key from both, the latest ``order_by``.

    Both sides must have the same columns.  Keys compare as in
    :func:`latest_by_key`: NULL equals NULL, and a key that either side
    repeats is left once.  Ties keep the target row, so a re-applied batch
    changes nothing.  One keyed aggregate at every size.
    """
    rank = "__from_batch"
    both = target.select("*", F.lit(0).alias(rank)).unionByName(batch.select("*", F.lit(1).alias(rank)))
    # Order by (order_by, rank desc): on equal timestamps the target row (rank 0) wins.
    packed_order = F.struct(F.col(quote(order_by)), (F.lit(1) - F.col(rank)).alias("__prefer_target"))
    rest = [c for c in target.columns if c not in keys]
    packed = F.struct(*[F.col(quote(c)) for c in rest])
    grouped = both.groupBy(*[F.col(quote(k)) for k in keys]).agg(F.max_by(packed, packed_order).alias("__latest"))
    return grouped.select(
        *[F.col(quote(c)) if c in keys else F.col("__latest." + quote(c)).alias(c) for c in target.columns]
    )
