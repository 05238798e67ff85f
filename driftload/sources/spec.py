"""Dataset specifications: what a dataset is, where its rows come from, how it loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import quote

# Run default: the first season loaded and the end of the range, which is
# excluded, so the default range covers 1999 to 2024.
DEFAULT_YEARS = (1999, 2025)

# Variant options, in the order their predicates are applied and reported.
VARIANT_OPTIONS = ("positions", "stat_type", "level", "frequency")


@dataclass(frozen=True)
class DatasetSpec:
    """One catalog dataset.

    ``key`` is what runs pick or exclude; ``table`` is the target table's
    name.  A ``seasonal`` dataset loads one season per batch, filtered on
    ``season_column`` (or on the year of the ``season_from`` timestamp,
    expressed as a range so it reaches the file scan); a snapshot loads
    whole.  ``filters`` narrow a shared source to a variant by exact
    equality; ``unapplied`` names options that were set with a value that
    is not a single string and are therefore not applied.

    The rows come from ``path`` read with ``format`` and ``options``, from a
    catalog table when ``format`` is ``"table"``, or from ``reader``, a
    callable taking the session.  A source that delivers each season apart
    names them by ``season_path``, a path with ``{season}`` in it, or by
    ``season_reader``, a callable taking the session and a season; each
    season is then read on its own, with its own columns and types.
    """

    key: str
    table: str
    seasonal: bool
    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    season_column: str | None = "season"
    season_from: str | None = None
    filters: Mapping[str, str] = field(default_factory=dict)
    unapplied: tuple[str, ...] = ()
    downcast: bool = False
    order: int = 0
    reader: Callable[[SparkSession], DataFrame] | None = None
    season_path: str | None = None
    season_reader: Callable[[SparkSession, int], DataFrame] | None = None

    @property
    def mode(self) -> str:
        return "seasonal" if self.seasonal else "snapshot"

    @property
    def season_name(self) -> str:
        return self.season_column or "season"

    @property
    def by_season(self) -> bool:
        """Whether each season is a delivery of its own."""
        return self.season_path is not None or self.season_reader is not None

    # -- reading ---------------------------------------------------------

    def read_delivery(self, spark: SparkSession, season: int) -> DataFrame:
        """One season's delivery, narrowed to this dataset's variant and to rows of that season."""
        if self.season_reader is not None:
            df = self.season_reader(spark, season)
        else:
            path = self.season_path.format(season=season)
            df = spark.read.format(self.format).options(**dict(self.options)).load(path)
        df = self._with_season(variant_filter(df, self.filters))
        return df.where(self.season_predicate(df, season, season + 1))

    def read_raw(self, spark: SparkSession) -> DataFrame:
        """The source as it is, with no predicate."""
        if self.reader is not None:
            return self.reader(spark)
        if self.path is None:
            raise ValueError(f"dataset {self.key!r} has neither a path nor a reader")
        if self.format == "table":
            return spark.table(self.path)
        return spark.read.format(self.format).options(**dict(self.options)).load(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The source narrowed to this dataset's variant; with a derived
        season, the season column is added."""
        return self._with_season(variant_filter(self.read_raw(spark), self.filters))

    def _with_season(self, df: DataFrame) -> DataFrame:
        if self.season_from is not None:
            df = df.withColumn(self.season_name, F.year(F.col(quote(self.season_from))).cast("int"))
        return df

    def season_predicate(self, df: DataFrame, beg: int, end: int) -> Column:
        """Predicate for seasons in ``[beg, end)``, in a form the scan can push down."""
        if self.season_from is None:
            c = F.col(quote(self.season_name))
            if end - beg == 1:
                return c == F.lit(beg)
            return (c >= F.lit(beg)) & (c < F.lit(end))
        c = F.col(quote(self.season_from))
        dt = df.schema[self.season_from].dataType
        lo = F.lit(f"{beg:04d}-01-01 00:00:00").cast(dt)
        hi = F.lit(f"{end:04d}-01-01 00:00:00").cast(dt)
        return (c >= lo) & (c < hi)

    def read_seasons(self, spark: SparkSession, beg: int, end: int) -> DataFrame:
        """Rows of seasons ``[beg, end)``."""
        df = self.read(spark)
        return df.where(self.season_predicate(df, beg, end))

    def read_season(self, spark: SparkSession, season: int) -> DataFrame:
        return self.read_seasons(spark, season, season + 1)


def variant_filter(df: DataFrame, filters: Mapping[str, Any]) -> DataFrame:
    """Keep rows whose column equals each set option exactly.

    Case and spaces matter and NULL never matches; an option set to ``None``
    filters nothing.  A list or tuple value keeps rows equal to any member.
    """
    for name, value in filters.items():
        if value is None:
            continue
        c = F.col(quote(name))
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.where(c.isin(list(value)))
        else:
            df = df.where(c == F.lit(value))
    return df
