"""Schema comparisons as DataFrames, for reports and checks before a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.types import sql_type_name
from .schema import case_collisions, fold_schemas, schema_diff, type_drift


def schema_diff_frame(spark: SparkSession, batch: T.StructType, target: T.StructType) -> DataFrame:
    """Batch columns the target lacks: ``column_name, data_type, ordinal`` (names compare exactly)."""
    rows = [(c.name, sql_type_name(c.data_type), c.ordinal) for c in schema_diff(batch, target, case_sensitive=True)]
    return spark.createDataFrame(rows, "column_name string, data_type string, ordinal int")


def case_collision_frame(spark: SparkSession, batch: T.StructType) -> DataFrame:
    """Groups of batch column names equal ignoring case: ``name_folded, names``."""
    return spark.createDataFrame(case_collisions(batch.names), "name_folded string, names array<string>")


def schema_fold_frame(spark: SparkSession, batches: Sequence[tuple[int, T.StructType]]) -> DataFrame:
    """Folded table schema of season batches: ``column_name, data_type, first_season``."""
    rows = [(c.name, sql_type_name(c.data_type), c.first_season) for c in fold_schemas(batches)]
    return spark.createDataFrame(rows, "column_name string, data_type string, first_season int")


def type_drift_frame(spark: SparkSession, batch: T.StructType, target: T.StructType) -> DataFrame:
    """Batch columns whose type differs from the target's, and how each converts:
    ``column_name, batch_type, target_type, verdict``."""
    rows = [
        (d.name, sql_type_name(d.batch_type), sql_type_name(d.target_type), d.verdict)
        for d in type_drift(batch, target)
    ]
    return spark.createDataFrame(rows, "column_name string, batch_type string, target_type string, verdict string")
