"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are counted by membership
pattern; a small flow network on the driver then routes each pattern's words to
the sources' quotas.  Every further copy of the same words costs more than the
last, so repetition is spread before it is deepened.  Spark selects the
documents of each pattern in a seeded order until its share is reached.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .text_arrays import count_words
from .work import numbered

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of all documents.
SHARE = 1.5
MAX_COPIES = 2
#: A pattern's documents are put in order in 2**ORDER_BITS parts, so that no task sorts a whole pattern.
ORDER_BITS = 12
#: Rows equal in id and text share a place in the order; they are counted by the task that numbered them, which these bits of ``uid`` leave out.
TASK_ROW_BITS = 33


def source_targets(sizes: dict, share: float = SHARE, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES) -> dict:
    """Words wanted of each source.  Sources take the weights in the order of their names, null last.

    No target exceeds ``max_copies`` times its source's size; what that cuts
    off is shared among the others by weight until none is above.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights)))
    targets, open_names, left = {}, names, share * sum(sizes.values())
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] >= max_copies * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_names}
        for name in full:
            targets[name] = float(max_copies * sizes[name])
            left -= targets[name]
        open_names = [name for name in open_names if name not in targets]
    return targets


def route_words(patterns: dict[tuple, int], targets: dict, max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to take of each pattern so that the sources' targets, to the nearest word, are met at least cost, copies counted.

    Finds the cheapest path from start to end that still has room, fills it,
    and repeats; copy k of a pattern costs k squared for each word.
    """
    room, cost, near = defaultdict(int), {}, defaultdict(set)

    def arc(a, b, words: float, price: float) -> None:
        room[a, b] += words
        cost[a, b], cost[b, a] = price, -price
        near[a].add(b)
        near[b].add(a)

    for pattern, words in patterns.items():
        for copy in range(1, max_copies + 1):
            arc("start", ("copy", pattern, copy), words, copy**2)
            arc(("copy", pattern, copy), ("pattern", pattern), words, 0)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), float("inf"), 0)
    for source, words in targets.items():
        arc(("source", source), "end", round(words), 0)

    while True:
        best, came, queue = {"start": 0.0}, {}, ["start"]
        while queue:
            a = queue.pop(0)
            for b in near[a]:
                if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")) - 1e-12:
                    best[b], came[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if "end" not in best:
            break
        path, b = [], "end"
        while b != "start":
            path.append((came[b], b))
            b = came[b]
        words = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= words
            room[b, a] += words
    return {
        pattern: sum(room[("copy", pattern, copy), "start"] for copy in range(1, max_copies + 1))
        for pattern in patterns
    }


def _words(text: Column) -> Column:
    return F.arrow_udf(count_words, "long")(text)


def _ahead(by: list[str], *order: str, words: str = "words") -> Column:
    """The words before each row among those with the same ``by``."""
    before = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(words).over(before), F.lit(0))


def _mixed(docs: DataFrame, id_col: str, text_col: str, sources: Column, share: float, weights: tuple, max_copies: int, seed: int):
    """The numbered rows with their place in the order; the same rows with their copies; sizes and targets by source.

    The words ahead of a row never shrink along the order, so the documents
    taken once more than the others of their pattern are its first ones.  The
    last of them is all that the rows need to know: one small row for each
    pattern goes to every machine, and no text is shuffled.
    """
    spark = docs.sparkSession
    rows = numbered(
        docs, "mix", size=_words(F.col(text_col)), pattern=F.array_sort(F.array_distinct(sources)),
        order=F.xxhash64(F.lit(seed), id_col, text_col),
    )
    counted = {tuple(pattern or [None]): int(words) for pattern, words in rows.groupBy("pattern").agg(F.sum("size")).collect()}
    sizes = defaultdict(int)
    for pattern, words in counted.items():
        for source in pattern:
            sizes[source] += words
    targets = source_targets(sizes, share, weights, max_copies)
    taken = route_words(counted, targets, max_copies)

    shares = {pattern: divmod(taken[pattern], words) if words else (0, 0) for pattern, words in counted.items()}
    rests = spark.createDataFrame([(list(pattern), rest) for pattern, (_, rest) in shares.items()], "pattern array<string>, rest long")

    rows = rows.withColumns({"part": F.shiftrightunsigned("order", 64 - ORDER_BITS), "task": F.shiftright("uid", TASK_ROW_BITS)})
    part, place = ["pattern", "part"], ["pattern", "part", "order", "task"]
    words = F.sum("size").alias("words")
    parts = rows.groupBy(part).agg(words).select(*part, _ahead(["pattern"], "part").alias("before")).join(rests, "pattern")
    places = rows.groupBy(place).agg(words).withColumn("ahead", _ahead(part, "order", "task")).join(parts, part)
    places = places.select(*place, (F.col("rest") - F.col("before") - F.col("ahead")).alias("left"))
    ordered = rows.select("uid", *place, "size").withColumn("ahead", _ahead(place, "uid", words="size")).join(places, place)
    once_more = ordered.where(F.col("ahead") + F.col("size") / 2 < F.col("left"))
    at = F.struct("part", "order", "task", "uid")
    last = {tuple(pattern): end for pattern, end in once_more.groupBy("pattern").agg(F.max(at)).collect()}

    copies = spark.createDataFrame(
        [(list(pattern), whole, last.get(pattern)) for pattern, (whole, _) in shares.items()],
        "pattern array<string>, whole int, last struct<part: long, order: long, task: long, uid: long>",
    )
    is_first = F.coalesce(at <= F.col("last"), F.lit(False))
    placed = rows.join(F.broadcast(copies), "pattern").select(
        "uid", "row", "pattern", F.col("size").alias("words"), (F.col("whole") + is_first.cast("int")).alias("copies")
    )
    return rows, placed, sizes, targets


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = SHARE, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
) -> DataFrame:
    """The documents of the mix with all their columns; one taken twice stands there twice.

    ``source_col`` holds one source or an array of them; null is a source of its own.
    """
    _, placed, _, _ = _mixed(docs, id_col, text_col, _sources(docs, source_col), share, weights, max_copies, seed)
    return placed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _sources(docs: DataFrame, source_col: str) -> Column:
    source, none = F.col(source_col), F.array(F.lit(None).cast("string"))
    if isinstance(docs.schema[source_col].dataType, T.ArrayType):
        return F.when(F.size(source) > 0, source.cast("array<string>")).otherwise(none)
    return F.array(source.cast("string"))


def mix_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    share: float = SHARE, weights: tuple = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
) -> DataFrame:
    """One row for each row of ``docs``: its words, its source's words and target, and the words taken of it, copies counted.

    For a document of several sources the first by name is reported.  Reruns
    with the same seed take the same documents; of rows that repeat both id and
    text, any may come first.
    """
    docs = docs.select(id_col, text_col, source_col)
    _, placed, sizes, targets = _mixed(docs, id_col, text_col, _sources(docs, source_col), share, weights, max_copies, seed)
    by_source = docs.sparkSession.createDataFrame(
        [(name, sizes[name], targets[name]) for name in sizes], "source string, source_size long, target double"
    )
    first = F.get("pattern", F.lit(0))
    return placed.join(F.broadcast(by_source), first.eqNullSafe(F.col("source"))).select(
        F.col("row")[id_col].alias(id_col), F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.col("copies")).alias("taken")
    )
