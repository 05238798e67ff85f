"""Conform batches to a table schema and union them by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import fold, quote
from ..functions.types import convert, merged_type, storable_type


def conform(df: DataFrame, target: T.StructType, case_sensitive: bool = False) -> DataFrame:
    """Reshape ``df`` to exactly ``target``: same column names, order and types.

    Columns are matched by name; target columns missing from the batch are
    typed NULLs; batch columns the target lacks are dropped; values are
    converted by the rules in :mod:`driftload.functions.types`.
    """
    fields = {(f.name if case_sensitive else fold(f.name)): f for f in df.schema.fields}
    cols = []
    for t in target.fields:
        src = fields.get(t.name if case_sensitive else fold(t.name))
        if src is None:
            cols.append(F.lit(None).cast(t.dataType).alias(t.name))
        else:
            cols.append(convert(F.col(quote(src.name)), src.dataType, t.dataType, t.name).alias(t.name))
    return df.select(*cols)


def union_schema(schemas: Sequence[T.StructType], case_sensitive: bool = False) -> T.StructType:
    """Union of column sets, in order of first appearance, the first type winning, inside nested columns too."""
    seen: dict[str, T.StructField] = {}
    for s in schemas:
        for f in s.fields:
            k = f.name if case_sensitive else fold(f.name)
            if k not in seen:
                seen[k] = T.StructField(f.name, storable_type(f.dataType), True)
            else:
                seen[k] = T.StructField(seen[k].name, merged_type(seen[k].dataType, f.dataType), True)
    return T.StructType(list(seen.values()))


def append_by_name(*batches: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """UNION ALL by column name: every row of every batch is kept.

    A column missing from a batch reads NULL there.  Each batch is first
    conformed to the union schema, so types follow the first batch that
    carried the column instead of whatever ``unionByName`` would widen to.
    """
    if not batches:
        raise ValueError("append_by_name needs at least one batch")
    schema = union_schema([b.schema for b in batches], case_sensitive)
    return reduce(DataFrame.union, [conform(b, schema, case_sensitive) for b in batches])
