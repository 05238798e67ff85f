"""Repair of conversation structure: the cheapest edits that make turns alternate between user and assistant.

A repaired conversation is empty, or an optional system turn and then pairs of
a user's and an assistant's turn.  A Viterbi pass over a conversation's rows
keeps the cheapest way into each state (what the last kept turn was).  The ways
share a tree of backpointers.  Branches that no way leads through any more are
cut off, and as soon as all ways begin alike, the common edits are final: they
are handed on and leave memory.  So a conversation of any length passes through
one task as a stream.  Of equally cheap ways the one whose edits come first in
ASCII order is kept; only edits not yet final can differ, and these are compared
in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a row that stays although its text breaks off.
TRUNCATED_COST = 5
#: From any state two insertions and a deletion lead to the prospects of any other, so a way that costs more extra is lost.
REACH = 2 * COST[INSERT] + COST[DELETE]

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACES = " \t\n\x0b\x0c\r"
#: Initials that may follow each state; a state is the initial of the last turn, or empty at the start.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_BATCH = 2000


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """A node of the backpointer tree; the number of its children counts the ways through it."""

    __slots__ = ("kind", "role", "row", "parent", "children", "depth")

    def __init__(self, kind: str, role: str | None, row: Row | None, parent: Edit | None):
        self.kind, self.role, self.row, self.parent, self.children = kind, role, row, parent, set()
        self.depth = parent.depth + 1 if parent else 0
        if parent:
            parent.children.add(self)

    def cut(self) -> None:
        """Remove this edit, and those before it that lead nowhere else."""
        node = self
        while node.parent and not node.children:
            node.parent.children.discard(node)
            node = node.parent

    @property
    def cost(self) -> int:
        return COST[self.kind] + TRUNCATED_COST * (self.kind in (KEEP, REROLE) and self.row.fault == TRUNCATED)


def _comes_first(one: tuple, other: tuple) -> bool:
    """Whether the way (cost, edit before, kind) is cheaper, or as cheap and first in ASCII order."""
    if one[0] != other[0]:
        return one[0] < other[0]
    a, b, left, right = one[1], other[1], [one[2]], [other[2]]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.parent
        else:
            right.append(b.kind)
            b = b.parent
    return left[::-1] < right[::-1]


def _with_insertions(ways: dict[str, tuple[int, Edit]]) -> dict[str, tuple[int, Edit]]:
    """The same ways, or cheaper ones that end in an inserted turn."""
    out = dict(ways)
    for state, (cost, last) in ways.items():
        to = "a" if state == "u" else "u"
        new = (cost + COST[INSERT], last, INSERT)
        if to not in out or _comes_first(new, (*out[to], "")):
            out[to] = (new[0], Edit(INSERT, _ROLES[to], None, last))
    return out


def repairs(rows: Iterable[Row]) -> Iterator[Edit]:
    """The edits that repair one conversation, in order, each as soon as it is final."""
    root = Edit("", None, None, None)
    ways = {"": (0, root)}
    for row in rows:
        before = _with_insertions(ways)
        best: dict[str, tuple] = {}

        def offer(state: str, cost: int, last: Edit, kind: str, role: str | None) -> None:
            way = (cost, last, kind, role)
            if state not in best or _comes_first(way, best[state]):
                best[state] = way

        for state, (cost, last) in before.items():
            offer(state, cost + COST[DELETE], last, DELETE, None)
            if row.fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (row.fault == TRUNCATED)
            initial = row.role[:1]
            if initial and initial in _FOLLOWS[state]:
                offer(initial, cost + COST[KEEP], last, KEEP, row.role)
            to = "a" if state == "u" else "u"
            offer(to, cost + COST[REROLE], last, REROLE, _ROLES[to])
        limit = min(way[0] for way in best.values()) + REACH
        earlier = {child for _, last in ways.values() for child in (last, *last.children)}
        ways = {s: (cost, Edit(kind, role, row, last)) for s, (cost, last, kind, role) in best.items() if cost <= limit}
        for edit in earlier:
            edit.cut()
        while len(root.children) == 1:
            (root,) = root.children
            root.parent = None
            yield root
    first, *others = ((*way, "") for state, way in _with_insertions(ways).items() if state in ("", "a"))
    for way in others:
        first = way if _comes_first(way, first) else first
    rest, edit = [], first[1]
    while edit is not root:
        rest.append(edit)
        edit = edit.parent
    yield from reversed(rest)


def _rows_with_faults(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """id, turn, role, text and fault; a conversation's rows are together in one partition, in order."""
    spaces = F.lit(_SPACES)
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).repartition("id")
    copies = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", spaces), F.lit(1))
    fault = (
        F.when(last == "", BLANK).when(F.row_number().over(copies) > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    return rows.withColumn("fault", fault).sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, rows) of each conversation; its rows are read as they are used."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, (Row(*row[1:]) for row in group)


def _as_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _mapped(rows: DataFrame, function, columns: str) -> DataFrame:
    """``function(id, rows)`` of every conversation; it yields tuples of an id and ``columns``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches((row for key, group in _conversations(batches) for row in function(key, group)), arrow)

    return rows.mapInArrow(run, schema)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each edit: conversation, step, edit (K, R, D or I), and the row's turn, role and text after it.

    Rows count in the order of their turns, null first.  A null role or text is
    empty.  A row is blank without a visible character, else a duplicate if
    its role and text stood earlier in the conversation, else truncated unless
    it ends in ``.``, ``!`` or ``?``.  Blank rows and duplicates are deleted.
    """

    def edits(key, rows: Iterator[Row]) -> Iterator[tuple]:
        for step, edit in enumerate(repairs(rows)):
            row = edit.row
            text = "" if row is None else row.text
            yield key, step, edit.kind, row and row.turn, edit.role, None if edit.kind == DELETE else text, row and row.fault

    rows = _rows_with_faults(turns, id_col, turn_col, role_col, text_col)
    return _mapped(rows, edits, "step long, edit string, turn long, role string, text string, fault string").withColumnRenamed("id", id_col)


def repair_report(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each conversation: its faults, the cost of its repair, the edits, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the smallest and the largest;
    ``illegal`` counts neighbours that may not follow each other.
    """

    def report(key, rows: Iterator[Row]) -> Iterator[tuple]:
        faults, turns, illegal = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), [None, None, 0], 0

        def counted(rows: Iterator[Row]) -> Iterator[Row]:
            nonlocal illegal
            before = None
            for row in rows:
                if row.fault:
                    faults[row.fault] += 1
                if row.turn is not None and row.turn != turns[1]:
                    turns[:] = [row.turn if turns[0] is None else turns[0], row.turn, turns[2] + 1]
                if before is not None:
                    illegal += before + row.role[:1] not in ("su", "ua", "au")
                before = row.role[:1]
                yield row

        digest, kinds, cost, begun = hashlib.sha256(), [], 0, False
        for edit in repairs(counted(rows)):
            kinds.append(edit.kind)
            cost += edit.cost
            if edit.kind != DELETE:
                digest.update(f"{'\n' * begun}{edit.role}:{edit.row.text if edit.row else ''}".encode())
                begun = True
        gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
        yield key, gaps, *faults.values(), illegal, cost, "".join(kinds), digest.hexdigest()

    rows = _rows_with_faults(turns, id_col, turn_col, role_col, text_col)
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _mapped(rows, report, columns).withColumnRenamed("id", id_col)
