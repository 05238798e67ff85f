"""Normalisation applied to every batch before it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ref(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_for_storage(df: DataFrame, downcast: bool = False, untyped_as_text: bool = True) -> DataFrame:
    """NaN becomes NULL, untyped all-NULL columns become text, and with
    ``downcast`` every DOUBLE column is stored as FLOAT.

    One projection over the batch that rewrites only the columns that need
    it, in place; nested values pass through untouched.  A batch for an
    existing table keeps its untyped columns (``untyped_as_text=False``), so
    that they take the table's types.
    """
    changed = {}
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            c = F.nanvl(_ref(field.name), F.lit(None).cast(dt))
            if downcast and isinstance(dt, T.DoubleType):
                c = c.cast(T.FloatType())
            changed[field.name] = c
        elif isinstance(dt, T.NullType) and untyped_as_text:
            changed[field.name] = _ref(field.name).cast(T.StringType())
    return df.withColumns(changed) if changed else df


def downcast_floats(df: DataFrame) -> DataFrame:
    """Store every DOUBLE column as single-precision FLOAT, NaN first becoming NULL."""
    return normalize_for_storage(df, downcast=True)
