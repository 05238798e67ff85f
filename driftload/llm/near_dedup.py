"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, linked without comparing all pairs.

A fingerprint is mapped to its bit counts in 16 segments of 4 bits.  The
Manhattan distance of two such points is never above the bit distance of the
fingerprints.  Two fingerprints at most two bits apart have a midpoint one bit
from both, so both reach the midpoint's grid cell in one step: each fingerprint
is joined to the cells within one step, and cells that only one fingerprint
reaches drop out.  In the cells that are left, the exact midpoints decide:
sharing one is the same as differing in at most two bits.  Each midpoint links
its fingerprints (at most 65) to the smallest of them, so a crowd of near
copies gives links in proportion to its size, and no link is lost.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .work import kept_rows, numbered, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42


def fingerprint_of(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """Bit i is set if more than half of the shingles' hashes have it; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(word) + 1 for word in words))
    line = b" ".join(words)
    shingles = [line[a : b - 1] for a, b in zip([0, *ends], ends[words_each - 1 :])] or [line]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py() or "", words_each) for text in texts], pa.int64())

    return fingerprints(text)


def _segment_counts(bits: Column) -> Column:
    """Bit counts of the 16 four-bit segments, each in its own four bits of a long."""
    lowest = F.lit(0x1111111111111111)
    first, *others = (F.shiftrightunsigned(bits, place).bitwiseAND(lowest) for place in range(4))
    return sum(others, first)


def _bit(position: str) -> Column:
    return F.expr(f"shiftleft(1L, {position})")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints at most two bits apart; ``prints`` has each one once."""
    # Step 0 stays; steps 1 to 16 add one to a segment's count, steps 17 to 32 take one off.
    steps = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("step"))
    steps = steps.withColumn("segment", F.expr("(step + 15) % 16")).withColumn("up", F.col("step") <= 16)
    count = F.expr("shiftrightunsigned(counts, 4 * segment) & 15")
    cells = steps.withColumn("counts", _segment_counts(F.col("fingerprint"))).where(
        (F.col("step") == 0) | F.when(F.col("up"), count < 4).otherwise(count > 0)
    )
    one = _bit("4 * segment")
    cells = cells.withColumn(
        "cell", F.when(F.col("step") == 0, F.col("counts")).when(F.col("up"), F.col("counts") + one).otherwise(F.col("counts") - one)
    )
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    # Spark's size estimates do not count the rows that explode adds: without the hint it may send all cells to every machine.
    shared = shared.where("low <> high").select("cell").hint("merge")
    near = cells.join(shared, "cell").select("fingerprint", "step", "segment", "up")

    position = F.when(F.col("step") == 0, F.array(F.lit(-1))).otherwise(F.expr("sequence(4 * segment, 4 * segment + 3)"))
    flips = near.select("fingerprint", "up", F.explode(position).alias("position"))
    is_set = F.expr("shiftrightunsigned(fingerprint, position) & 1") == 1
    flips = flips.where((F.col("position") < 0) | (is_set != F.col("up")))
    middle = F.when(F.col("position") < 0, F.col("fingerprint")).otherwise(F.col("fingerprint").bitwiseXOR(_bit("position")))
    met = flips.groupBy(middle.alias("middle")).agg(F.min("fingerprint").alias("b"), F.collect_set("fingerprint").alias("all"))
    return met.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def _with_groups(rows: DataFrame, order: Column) -> DataFrame:
    """Adds ``first``, the smallest ``order`` among the rows whose fingerprints are connected."""
    prints = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(prints)).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = prints.groupBy("root").agg(F.min("first").alias("first"))
    groups = prints.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return rows.join(groups, "fingerprint")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: id, fingerprint as 16 hexadecimal digits, and the smallest id of its group.

    Texts without words have fingerprint zero and are linked like others.  A
    group without any id has a null ``component_id``.
    """
    rows = stored(docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint")), "fingerprints")
    grouped = _with_groups(rows, F.col(id_col))
    return grouped.select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, that with the smallest id (null last), with all its columns."""
    rows = numbered(docs, "near", fingerprint=simhash(F.col(text_col)))
    doc_id = F.col("row")[id_col]
    order = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "uid")
    grouped = _with_groups(rows.select("uid", "fingerprint", order.alias("order")), F.col("order"))
    return kept_rows(rows, grouped.where(F.col("uid") == F.col("first.uid")))
