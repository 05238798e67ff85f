"""Sources defined by a function from a season, or a part of one, to its rows.

The function runs on executors, one input partition per season or part, through
Spark's Python data source API.  Its schema is declared up front, so
planning never calls it.  It may return a ``pyarrow.Table``, a
``pandas.DataFrame`` or an iterable of tuples.
"""

from __future__ import annotations

import itertools
import operator
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

_counter = itertools.count()
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
_TESTS = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda value, wanted: value in wanted,
}


class SeasonPartition(InputPartition):
    """One season, read by one task."""

    def __init__(self, season: int):
        super().__init__(season)
        self.season = season


def _batches(result: Any, schema: T.StructType):
    """Turn what the season function returned into Arrow batches or rows."""
    import pyarrow as pa

    if hasattr(result, "to_dict") and hasattr(result, "columns"):
        result = pa.Table.from_pandas(result[schema.names], preserve_index=False)
    if isinstance(result, pa.Table):
        yield from result.select(schema.names).to_batches()
        return
    for row in result:
        yield tuple(row)


def season_function_source(fetch: Callable[[int], Any], schema: T.StructType, name: str | None = None) -> type[DataSource]:
    """Build a data source class whose partitions are seasons read by ``fetch``.

    Read it with ``spark.read.format(name).option("beg", b).option("end", e)``;
    seasons are ``[beg, end)``.  The classes are shipped to executors by
    value, so executors need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source_name = name or f"season_function_{next(_counter)}"
    ddl = schema

    class _Reader(DataSourceReader):
        def __init__(self, options: dict[str, str], schema: T.StructType):
            self.beg = int(options.get("beg"))
            self.end = int(options.get("end"))
            self.schema = schema

        def partitions(self):
            return [SeasonPartition(y) for y in range(self.beg, self.end)]

        def read(self, partition: SeasonPartition):
            yield from _batches(fetch(partition.season), self.schema)

    class _Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self):
            return ddl

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _Reader(self.options, schema)

    return _Source


def read_function_source(
    spark: SparkSession,
    fetch: Callable[[int], Any],
    schema: T.StructType,
    years: tuple[int, int],
) -> DataFrame:
    """Rows of seasons ``[years[0], years[1])`` produced by ``fetch`` on executors."""
    source = season_function_source(fetch, schema)
    spark.dataSource.register(source)
    return (
        spark.read.format(source.name())
        .schema(schema)
        .option("beg", str(years[0]))
        .option("end", str(years[1]))
        .load()
    )


class Part(InputPartition):
    """One part of a source, such as a week, read by one task."""

    def __init__(self, values: tuple):
        super().__init__(values)
        self.values = values


def _passes(part: dict[str, Any], condition: Filter) -> bool:
    """Whether rows of a part can meet a condition; True where the part does not tell."""
    test, column = _TESTS.get(type(condition)), getattr(condition, "attribute", ())
    if test is None or len(column) != 1 or part.get(column[0]) is None:
        return True
    return test(part[column[0]], condition.value)


def read_function_parts(
    spark: SparkSession, fetch: Callable[..., Any], schema: T.StructType, columns: Sequence[str], parts: Iterable[tuple]
) -> DataFrame:
    """Rows of the given parts, each fetched by a task of its own through ``fetch(*part)``.

    ``columns`` names the columns whose values a part fixes, such as season and
    week, so a large season is fetched by several tasks.  Where the session
    allows it (``spark.sql.python.filterPushdown.enabled``), a part that a filter
    on these columns rules out is not fetched.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source_name, names, wanted = f"part_function_{next(_counter)}", tuple(columns), [tuple(p) for p in parts]

    class _Reader(DataSourceReader):
        def __init__(self):
            self.parts = wanted

        def partitions(self):
            return [Part(values) for values in self.parts]

        def read(self, partition: Part | None):
            # Without any part Spark still asks once, for no partition.
            if partition is not None:
                yield from _batches(fetch(*partition.values), schema)

    class _FilteringReader(_Reader):
        def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
            self.parts = [p for p in self.parts if all(_passes(dict(zip(names, p)), f) for f in filters)]
            return filters  # Spark checks every row again, as a part may hold others

    reader = _FilteringReader if spark.conf.get(PUSHDOWN, "false").lower() == "true" else _Reader

    class _Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self):
            return schema

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return reader()

    spark.dataSource.register(_Source)
    return spark.read.format(source_name).schema(schema).load()
