"""Schema comparison: what a batch adds, how its types convert, and whether its names collide.

Everything here works on ``StructType`` values on the driver; no rows are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import types as T

from ..functions.names import fold
from ..functions.types import conversion_verdict, merged_type, same_type, sql_type_name, storable_type, structs_in


@dataclass(frozen=True)
class NewColumn:
    name: str
    data_type: T.DataType
    ordinal: int  # 1-based position in the batch


@dataclass(frozen=True)
class TypeDrift:
    name: str
    batch_type: T.DataType
    target_type: T.DataType
    verdict: str


@dataclass(frozen=True)
class FoldedColumn:
    name: str
    data_type: T.DataType
    first_season: int


class SchemaError(ValueError):
    """A batch cannot be stored in its table as it is."""


def _lookup(schema: T.StructType, case_sensitive: bool) -> dict[str, T.StructField]:
    if case_sensitive:
        return {f.name: f for f in schema.fields}
    return {fold(f.name): f for f in schema.fields}


def _key(name: str, case_sensitive: bool) -> str:
    return name if case_sensitive else fold(name)


def schema_diff(batch: T.StructType, target: T.StructType, case_sensitive: bool = True) -> list[NewColumn]:
    """Batch columns that the target lacks, with the batch's types, in batch order.

    Columns only in the target are not listed.  By default names compare
    exactly; loads compare them the way the session resolves names.
    """
    known = _lookup(target, case_sensitive)
    return [
        NewColumn(f.name, f.dataType, i)
        for i, f in enumerate(batch.fields, start=1)
        if _key(f.name, case_sensitive) not in known
    ]


def case_collisions(names: Iterable[str]) -> list[tuple[str, list[str]]]:
    """Groups of two or more names that are equal when case is ignored.

    Returns ``(folded, names)`` pairs, names in ascending byte order.
    """
    groups: dict[str, list[str]] = defaultdict(list)
    for n in names:
        groups[fold(n)].append(n)
    return sorted(
        (k, sorted(v, key=lambda s: s.encode("utf-8")))
        for k, v in groups.items()
        if len(v) > 1
    )


def check_case_collisions(schema: T.StructType) -> None:
    """Reject a batch whose column names, or the field names of a struct in it, collide when case is ignored."""
    groups = [group for struct in structs_in(schema) for group in case_collisions(struct.names)]
    if groups:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in groups)
        raise SchemaError(f"column names collide when case is ignored: {detail}")


def type_drift(batch: T.StructType, target: T.StructType, case_sensitive: bool = False) -> list[TypeDrift]:
    """Batch columns the target has with a different type, and how each converts."""
    known = _lookup(target, case_sensitive)
    out = []
    for f in batch.fields:
        t = known.get(_key(f.name, case_sensitive))
        if t is None or same_type(t.dataType, f.dataType):
            continue
        out.append(TypeDrift(f.name, f.dataType, t.dataType, conversion_verdict(f.dataType, t.dataType)))
    return out


def check_type_drift(batch: T.StructType, target: T.StructType, case_sensitive: bool = False) -> list[TypeDrift]:
    """Raise ``SchemaError`` if any batch column cannot be stored in its target column."""
    drift = type_drift(batch, target, case_sensitive)
    bad = [d for d in drift if d.verdict == "error"]
    if bad:
        detail = ", ".join(
            f"{d.name} {sql_type_name(d.batch_type)} into {sql_type_name(d.target_type)}" for d in bad
        )
        raise SchemaError(f"batch rejected, incompatible column types: {detail}")
    return drift


def fold_schemas(batches: Sequence[tuple[int, T.StructType]], case_sensitive: bool = False) -> list[FoldedColumn]:
    """Fold season batch schemas, in season order, into the table schema.

    The first type seen for a column wins and columns never disappear,
    exactly as a season-by-season load would leave the table.  Inner fields of
    nested columns are folded alike.
    """
    seen: dict[str, FoldedColumn] = {}
    order: list[str] = []
    for season, schema in sorted(batches, key=lambda b: b[0]):
        for f in schema.fields:
            k = _key(f.name, case_sensitive)
            if k not in seen:
                seen[k] = FoldedColumn(f.name, storable_type(f.dataType), season)
                order.append(k)
            else:
                seen[k] = replace(seen[k], data_type=merged_type(seen[k].data_type, f.dataType))
    return [seen[k] for k in order]


def folded_struct(folded: Sequence[FoldedColumn]) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.data_type, True) for c in folded])
