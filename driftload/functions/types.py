"""Type names and the conversion rules used when a batch meets a table.

A table keeps the first type it saw for a column.  When a later batch
carries another type, the value is converted the way a relational
database converts on assignment:

==================================  ===================  =================
batch type into table type          verdict              expression
==================================  ===================  =================
same type                           ``same``             unchanged
untyped all-NULL column             ``null``             typed NULL
integer/float into wider numeric    ``cast``             ``cast``
double/decimal into float           ``cast``             range check, cast
wider integer into narrower         ``cast_checked``     range check, cast
float/decimal into integer          ``round_half_even``  ``bround``, cast
number/boolean into text            ``to_text``          ``cast(string)``
date/timestamp into text            ``to_text``          ``cast(string)``
date and timestamp kinds            ``cast``             ``cast``
nested into nested of its kind      ``nested``           part by part
text into number, boolean into num  ``error``            batch rejected
==================================  ===================  =================

Inner fields of nested values follow the rules of columns: they match by name
whatever their case, and fields that only the batch has join the table's type
(:func:`merged_type`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .names import fold

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_BOUNDS = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}
_DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def sql_type_name(dt: T.DataType) -> str:
    """Upper-case Spark SQL name of a type, such as ``INT``, ``DOUBLE`` or ``VOID``."""
    return dt.simpleString().upper()


def _is_integral(dt: T.DataType) -> bool:
    return type(dt) in _INTEGRAL_RANK


def _is_fractional(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType))


def _is_numeric(dt: T.DataType) -> bool:
    return _is_integral(dt) or _is_fractional(dt)


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Whether two types are equal apart from which nested values may be NULL."""
    return a == b or a.simpleString() == b.simpleString()


def storable_type(dt: T.DataType) -> T.DataType:
    """Type a new column is created with: untyped columns and inner fields become text."""
    if isinstance(dt, T.NullType):
        return T.StringType()
    return _with_parts(dt, storable_type)


def _with_parts(dt: T.DataType, change: Callable[[T.DataType], T.DataType]) -> T.DataType:
    """A nested type whose parts are changed and may be NULL; any other type as it is."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, change(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(change(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(change(dt.keyType), change(dt.valueType))
    return dt


def structs_in(dt: T.DataType) -> Iterator[T.StructType]:
    """The type itself, if it has fields, and all structs inside it."""
    if isinstance(dt, T.StructType):
        yield dt
        for f in dt.fields:
            yield from structs_in(f.dataType)
    elif isinstance(dt, T.ArrayType):
        yield from structs_in(dt.elementType)
    elif isinstance(dt, T.MapType):
        yield from structs_in(dt.keyType)
        yield from structs_in(dt.valueType)


def merged_type(table: T.DataType, batch: T.DataType) -> T.DataType:
    """The table's type, with inner fields that only the batch has behind its own."""
    if isinstance(table, T.StructType) and isinstance(batch, T.StructType):
        own, other = {fold(f.name) for f in table.fields}, {fold(f.name): f.dataType for f in batch.fields}
        kept = [T.StructField(f.name, merged_type(f.dataType, other.get(fold(f.name), f.dataType))) for f in table.fields]
        return T.StructType(kept + [T.StructField(f.name, storable_type(f.dataType)) for f in batch.fields if fold(f.name) not in own])
    if isinstance(table, T.ArrayType) and isinstance(batch, T.ArrayType):
        return T.ArrayType(merged_type(table.elementType, batch.elementType))
    if isinstance(table, T.MapType) and isinstance(batch, T.MapType):
        return T.MapType(merged_type(table.keyType, batch.keyType), merged_type(table.valueType, batch.valueType))
    return table


def _common_parts(batch: T.DataType, target: T.DataType) -> list[tuple[T.DataType, T.DataType]] | None:
    """Types of the parts that two nested types of one kind share; None for other types."""
    if isinstance(batch, T.StructType) and isinstance(target, T.StructType):
        types = {fold(f.name): f.dataType for f in target.fields}
        return [(f.dataType, types[fold(f.name)]) for f in batch.fields if fold(f.name) in types]
    if isinstance(batch, T.ArrayType) and isinstance(target, T.ArrayType):
        return [(batch.elementType, target.elementType)]
    if isinstance(batch, T.MapType) and isinstance(target, T.MapType):
        return [(batch.keyType, target.keyType), (batch.valueType, target.valueType)]
    return None


def conversion_verdict(batch: T.DataType, target: T.DataType) -> str:
    """Name how a value of type ``batch`` is stored in a column of type ``target``."""
    if same_type(batch, target):
        return "same"
    if isinstance(batch, T.NullType):
        return "null"
    parts = _common_parts(batch, target)
    if parts is not None:
        return "error" if any(conversion_verdict(*pair) == "error" for pair in parts) else "nested"
    if isinstance(target, T.StringType):
        if isinstance(batch, (T.BooleanType, T.BinaryType)) or _is_numeric(batch):
            return "to_text"
        if isinstance(batch, _DATETIME) or isinstance(batch, T.StringType):
            return "to_text"
        return "error"
    if _is_integral(target):
        if _is_integral(batch):
            if _INTEGRAL_RANK[type(batch)] <= _INTEGRAL_RANK[type(target)]:
                return "cast"
            return "cast_checked"
        if _is_fractional(batch):
            return "round_half_even"
        return "error"
    if _is_fractional(target):
        if _is_numeric(batch):
            return "cast"
        return "error"
    if isinstance(target, _DATETIME) and isinstance(batch, _DATETIME):
        return "cast"
    return "error"


def convert(column: Column, batch: T.DataType, target: T.DataType, name: str) -> Column:
    """Expression converting ``column`` from ``batch`` type to ``target`` type.

    Raises ``TypeError`` for conversions that the table refuses.  Range
    checks raise at run time through ``raise_error`` so that an
    out-of-range value fails the write instead of wrapping around, whatever
    the session's ANSI setting.
    """
    verdict = conversion_verdict(batch, target)
    if verdict == "same":
        return column
    if verdict == "null":
        return F.lit(None).cast(target)
    if verdict == "error":
        raise TypeError(
            f"column {name!r}: {sql_type_name(batch)} cannot be stored as {sql_type_name(target)}"
        )
    if verdict == "nested":
        return _convert_parts(column, batch, target, name)
    if verdict == "cast" and isinstance(target, T.FloatType) and isinstance(batch, (T.DoubleType, T.DecimalType)):
        value = column.cast("double")
        finite = F.abs(value) < F.lit(float("inf"))
        lost = finite & (F.abs(column.cast(target)) == F.lit(float("inf")))
        return F.when(lost, _out_of_range(column, target, name)).otherwise(column.cast(target))
    if verdict in ("cast", "to_text"):
        return column.cast(target)
    if verdict == "round_half_even":
        source = column
        if isinstance(batch, (T.FloatType, T.DoubleType)):
            source = F.nanvl(column, F.lit(None).cast(batch))
        return _checked(F.bround(source, 0), target, name)
    if verdict == "cast_checked":
        return _checked(column, target, name)
    raise AssertionError(verdict)


def _convert_parts(column: Column, batch: T.DataType, target: T.DataType, name: str) -> Column:
    if isinstance(target, T.ArrayType):
        return F.transform(column, lambda item: convert(item, batch.elementType, target.elementType, name))
    if isinstance(target, T.MapType):
        keyed = F.transform_keys(column, lambda key, _: convert(key, batch.keyType, target.keyType, name))
        return F.transform_values(keyed, lambda _, value: convert(value, batch.valueType, target.valueType, name))
    sources, fields = {fold(f.name): f for f in batch.fields}, []
    for f in target.fields:
        source = sources.get(fold(f.name))
        if source is None:
            value = F.lit(None).cast(f.dataType)
        else:
            value = convert(column.getField(source.name), source.dataType, f.dataType, f"{name}.{f.name}")
        fields.append(value.alias(f.name))
    return F.when(column.isNotNull(), F.struct(*fields))


def _checked(column: Column, target: T.DataType, name: str) -> Column:
    low, high = _INTEGRAL_BOUNDS[type(target)]
    in_range = column.isNull() | column.between(F.lit(low), F.lit(high))
    return F.when(in_range, column.cast(target)).otherwise(_out_of_range(column, target, name))


def _out_of_range(column: Column, target: T.DataType, name: str) -> Column:
    text = F.lit(f"value out of range for {sql_type_name(target)} column {name}: ")
    return F.raise_error(F.concat(text, column.cast("string"))).cast(target)
