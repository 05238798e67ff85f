"""Football statistics derived from the loaded weekly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weekly counting statistics summed into season totals.
COUNT_STATS = (
    "completions",
    "attempts",
    "passing_tds",
    "carries",
    "rushing_tds",
    "receptions",
    "targets",
    "receiving_tds",
)
YARD_STATS = ("passing_yards", "interceptions", "rushing_yards", "receiving_yards", "fantasy_points")
SEASON_KEYS = ("player_id", "season", "season_type")


def season_totals(weekly: DataFrame) -> DataFrame:
    """Per-player season totals from weekly rows, after removing exact repeats.

    REG and POST are separate rows; ``games`` counts the weekly rows; NULLs
    are skipped in sums.  The rows are hash-partitioned once on the player
    season key, which both the de-duplication and the totals reuse, so the
    job has a single shuffle.
    """
    distinct = weekly.repartition(*SEASON_KEYS).dropDuplicates()
    return distinct.groupBy(*SEASON_KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(F.col(c)).cast("bigint").alias(c) for c in COUNT_STATS],
        *[F.sum(F.col(c)).cast("double").alias(c) for c in YARD_STATS],
    )
