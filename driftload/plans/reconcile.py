"""Reconcile a run: rows the source offered against rows the run wrote, per table and season."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import quote
from ..functions.stamp import STAMP_COLUMN
from ..sinks.tables import TableStore
from ..sources.spec import DatasetSpec


def reconcile(
    spark: SparkSession,
    store: TableStore,
    specs: Sequence[DatasetSpec],
    years: tuple[int, int],
    run_ts: datetime,
) -> DataFrame:
    """One row per seasonal table and season of ``[beg, end)``, counts of 0 included:
    ``table_name, season, source_rows, target_rows, matched``.

    Source rows pass the dataset's filters; target rows carry the run's
    stamp.  Both sides are per-season aggregates, so the joins are over a
    few rows per table.
    """
    beg, end = years
    seasonal = [s for s in specs if s.seasonal]
    grid = spark.createDataFrame(
        [(s.table, y) for s in seasonal for y in range(beg, end)],
        "table_name string, season int",
    )
    empty = spark.createDataFrame([], "table_name string, season int, n bigint")
    sources, targets = [], []
    for s in seasonal:
        src = s.read_seasons(spark, beg, end)
        sources.append(
            src.groupBy(F.col(quote(s.season_name)).cast("int").alias("season"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(s.table).alias("table_name"), "season", "n")
        )
        if store.exists(s.table):
            tgt = store.read(s.table)
            season = F.col(quote(s.season_name))
            targets.append(
                tgt.where((season >= beg) & (season < end) & (F.col(STAMP_COLUMN) == F.lit(run_ts)))
                .groupBy(season.cast("int").alias("season"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(s.table).alias("table_name"), "season", "n")
            )
    src_counts = reduce(DataFrame.unionByName, sources, empty).withColumnRenamed("n", "source_rows")
    tgt_counts = reduce(DataFrame.unionByName, targets, empty).withColumnRenamed("n", "target_rows")
    out = grid.join(src_counts, ["table_name", "season"], "left").join(tgt_counts, ["table_name", "season"], "left")
    source_rows = F.coalesce(F.col("source_rows"), F.lit(0)).cast(T.LongType())
    target_rows = F.coalesce(F.col("target_rows"), F.lit(0)).cast(T.LongType())
    return out.select(
        "table_name",
        "season",
        source_rows.alias("source_rows"),
        target_rows.alias("target_rows"),
        (source_rows == target_rows).alias("matched"),
    )
