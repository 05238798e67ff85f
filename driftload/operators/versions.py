"""Reading tables that were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stamp import STAMP_COLUMN


def latest_load_rows(table: DataFrame, season_col: str = "season", stamp_col: str = STAMP_COLUMN) -> DataFrame:
    """Per season, only the rows of that season's latest load.

    The latest stamp per season is a small aggregate (one row per season),
    joined back as a semi-join, so no season is ever gathered into one task.
    """
    latest = table.groupBy(F.col(quote(season_col)).alias("__season")).agg(
        F.max(F.col(quote(stamp_col))).alias("__stamp")
    )
    keyed = table.withColumn("__season", F.col(quote(season_col))).withColumn("__stamp", F.col(quote(stamp_col)))
    return keyed.join(latest, ["__season", "__stamp"], "left_semi").drop("__season", "__stamp")
