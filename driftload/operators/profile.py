"""Per-season profiles of loaded tables.

Each profile is one aggregation over the table: the season is the grouping
key and every column contributes counters, so the shuffle carries one
partial row per task and season, whatever the table's size or skew.
The wide result is then unpivoted to one row per (season, column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import quote


def _is_null(field: T.StructField):
    c = F.col(quote(field.name))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_null_profile(table: DataFrame, season_col: str = "season") -> DataFrame:
    """Rows and NULL counts per season and column (NaN counts as NULL).

    Output: ``season, column_name, n_rows, n_null``.
    """
    fields = table.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(_is_null(f)).alias(f"c{i}") for i, f in enumerate(fields)]
    wide = table.groupBy(F.col(quote(season_col)).alias("season")).agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("n_null")) for i, f in enumerate(fields)]
    )
    return wide.select("season", "n_rows", F.inline(pairs)).select(
        F.col("season").cast("int").alias("season"),
        "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_null").cast("bigint").alias("n_null"),
    )


def approx_column_profile(table: DataFrame, season_col: str = "season", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per season and column (HyperLogLog++).

    Each row is unfolded into one (season, column, value hash) entry per
    column, and one sketch is kept per (season, column) group, so a task
    holds one small sketch per group instead of one very wide row of
    sketches per season.  Values are hashed with 64-bit xxhash, exact on
    text.  ``rsd`` is the relative standard deviation of each estimate;
    0.01 keeps estimates well inside 5 % of the exact count.  Output:
    ``season, column_name, approx_distinct``.
    """
    fields = table.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.when(F.col(quote(f.name)).isNotNull(), F.xxhash64(F.col(quote(f.name)))).alias("h"),
            )
            for i, f in enumerate(fields)
        ]
    )
    long = table.select(F.col(quote(season_col)).alias("season"), F.inline(entries))
    sketched = long.groupBy("season", "i").agg(F.approx_count_distinct("h", rsd).alias("n"))
    return sketched.select(
        F.col("season").cast("int").alias("season"),
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.col("n").cast("double").alias("approx_distinct"),
    )


def season_load_profile(
    table: DataFrame,
    columns: Sequence[str],
    season_col: str = "season",
    stamp_col: str = "_date_loaded",
) -> DataFrame:
    """Per season: rows, filled count of each listed column, distinct load stamps.

    Output: ``season, n_rows, n_<column>..., n_loads``.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count(F.col(quote(c))).alias(f"n_{c}") for c in columns]
    aggs.append(F.count_distinct(F.col(quote(stamp_col))).alias("n_loads"))
    return table.groupBy(F.col(quote(season_col)).cast("int").alias("season")).agg(*aggs)


def season_row_counts(table: DataFrame, season_col: str = "season") -> DataFrame:
    """Rows per season: ``season, n_rows``."""
    return table.groupBy(F.col(quote(season_col)).cast("int").alias("season")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
