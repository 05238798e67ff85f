"""Season-range and snapshot scans of a dataset."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from .spec import DatasetSpec


def season_batches(spark: SparkSession, spec: DatasetSpec, years: tuple[int, int]) -> Iterator[tuple[int, DataFrame]]:
    """Each season of the half-open range ``[beg, end)`` as its own batch.

    The season predicate reaches the file scan (``PushedFilters``), so a
    season reads only the row groups, or partitions, that can hold it.  A
    dataset delivered season by season is read one delivery at a time, so
    each batch has the columns and types of its own delivery.
    """
    beg, end = years
    if end <= beg:
        return
    if spec.by_season:
        for season in range(beg, end):
            yield season, spec.read_delivery(spark, season)
        return
    # One read of the source (one file listing and schema) for the whole range.
    df = spec.read(spark)
    for season in range(beg, end):
        yield season, df.where(spec.season_predicate(df, season, season + 1))


def season_range(spark: SparkSession, spec: DatasetSpec, years: tuple[int, int]) -> DataFrame:
    """All seasons of ``[beg, end)`` in one scan."""
    return spec.read_seasons(spark, *years)


def snapshot(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """The whole source; a snapshot ignores any season range."""
    return spec.read(spark)
