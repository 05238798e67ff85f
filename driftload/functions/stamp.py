"""The load stamp: one instant per run, on every row of every table it writes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .names import fold

STAMP_COLUMN = "_date_loaded"


def run_timestamp(value: datetime | None = None) -> datetime:
    """Fix the run's stamp: a timezone-aware UTC instant.

    A naive ``datetime`` is read as UTC.  Passing ``None`` takes the current
    time once, so every table of the run shares it.
    """
    if value is None:
        return datetime.now(tz=timezone.utc)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def with_load_stamp(df: DataFrame, run_ts: datetime, column: str = STAMP_COLUMN) -> DataFrame:
    """Append the stamp column, replacing any column of the same name.

    The value is a literal, not ``current_timestamp()``, so it is the same
    in every job that reads these rows.  Names are compared case-folded,
    as Spark resolves them.
    """
    existing = [c for c in df.columns if fold(c) == fold(column)]
    if existing:
        df = df.drop(*existing)
    return df.withColumn(column, F.lit(run_timestamp(run_ts)))
