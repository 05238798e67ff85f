"""Periodic runs, syncmer fingerprints and conversation repair against plain versions of the same computation."""

import itertools
import random
import re

from pyspark.sql import functions as F

from driftload.llm import periodic_runs, syncmers, turn_repair
from driftload.llm.turn_repair import Row
from rows import TEXTS, documents, odd_documents, prose


def plain_runs(words):
    """Every run by trying each period: (start, length, period)."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def looping_texts():
    rng = random.Random(11)
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 60))]
        loop = [rng.choice("xyz") for _ in range(rng.randint(1, 5))] * rng.randint(0, 7)
        yield " ".join(words + loop + words[:9])


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    docs = odd_documents(spark).unionByName(documents(spark, list(looping_texts()), 1000))
    got = docs.select("text", periodic_runs.collapse_runs(F.col("text")).alias("found")).collect()
    assert len(got) == docs.count()
    for text, found in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        assert sorted(map(tuple, found.runs)) == runs and found.n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_run_report_names_the_longest_run(spark):
    docs = documents(spark, ["a b a b a b a b then c c c c c c c c", "no run at all", None])
    first, *others = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 8, 2, 4000)
    assert [tuple(r)[1:6] for r in others] == [(0, None, None, None, None)] * 2
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_anchors_are_the_smallest_closed_syncmers(spark):
    text = prose(random.Random(2), 150) + " é漢😀 end"
    hashes = lambda strings: [r[0] for r in spark.createDataFrame([(x,) for x in strings], "x string").select(F.xxhash64("x")).collect()]
    smers, kmers = (hashes(text[i : i + n] for i in range(len(text) - n + 1)) for n in (4, 8))
    closed = [(kmer >> 32, i) for i, kmer in enumerate(kmers) if min(smers[i], smers[i + 4]) <= min(smers[i + 1 : i + 4])]
    firsts = [next(group) for _, group in itertools.groupby(sorted(closed), key=lambda x: x[0])]
    (got,) = documents(spark, [text]).select(syncmers.anchors(F.col("text"))).first()
    assert [(x >> 32, x & 0xFFFFFFFF) for x in got] == firsts[: syncmers.ANCHORS]


def test_likeness_tells_edits_from_other_texts(spark):
    rng = random.Random(3)
    text, other = prose(rng, 400), prose(rng, 400)
    edited = text[: len(text) * 2 // 3] + other[: len(text) // 3]
    pairs = [(text, text), (text, edited), (text, other), ("a b " * 300, "a b " * 300), (None, ""), ("short", "short"), ("short", "other")]
    pairs += [(t, t) for t in TEXTS]
    frame = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    prints = frame.select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    same, near, far, loop, empty, short, unlike, *odd = [r[0] for r in prints.select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == loop == empty == short == 1 and set(odd) == {1} and unlike == 0
    assert 0.45 < near < 0.85 and far < 0.1
    assert prints.where("size(a) = 0 or size(a) > 64").isEmpty()


def cheapest_edits(rows):
    """The cheapest edits by trying all; ties go to those first in ASCII order."""
    best = None
    for kinds in itertools.product("KRD", repeat=len(rows)):
        for inserted in itertools.product(range(2), repeat=len(rows) + 1):
            roles, audit, cost = "", "", 0
            for i in range(len(rows) + 1):
                following = lambda: "a" if roles[-1:] == "u" else "u"
                if inserted[i]:
                    roles, audit, cost = roles + following(), audit + "I", cost + 5
                if i < len(rows):
                    kind, row = kinds[i], rows[i]
                    audit += kind
                    if kind != "D" and row.fault in ("blank", "duplicate"):
                        cost += 1000
                    cost += {"K": 0, "R": 1, "D": 2}[kind] + 5 * (kind != "D" and row.fault == "truncated")
                    roles += {"K": row.role[:1] or "?", "R": following(), "D": ""}[kind]
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest_edits():
    rng = random.Random(4)
    for _ in range(300):
        rows = [
            Row(i, rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), "text", rng.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
            for i in range(rng.randint(0, 5))
        ]
        edits = list(turn_repair.repairs(iter(rows)))
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest_edits(rows)


def test_edits_of_a_long_conversation_are_final_soon():
    rng, read, done = random.Random(5), 0, 0

    def rows():
        nonlocal read
        for i in range(20000):
            read += 1
            yield Row(i, rng.choice(["user", "assistant"]), "text", rng.choice([None] * 9 + ["truncated"]))

    for edit in turn_repair.repairs(rows()):
        done += edit.row is not None
        assert read - done < 200


def test_conversations_with_faults(spark):
    """Made-up chat turns: a repeated one, a blank one, one that breaks off, null values, and columns with other names."""
    turns = spark.createDataFrame(
        [
            (1, 0, "user", "Hello?", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 4, "user", " \n", "x"),
            (2, 0, "user", "One.", "x"), (2, 1, "user", "and then", "x"), (2, None, None, None, None), (3, None, "user", None, None),
        ],
        "conv_id int, turn int, role string, text string, fault string",
    )
    report = {r.conv_id: tuple(r)[1:8] for r in turn_repair.repair_report(turns).collect()}
    assert report == {1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (0, 1, 0, 1, 2, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D")}
    edits = turn_repair.repair_conversations(turns).where("conv_id = 1").orderBy("step").collect()
    assert [(e.edit, e.role, e.text, e.fault) for e in edits] == [
        ("K", "user", "Hello?", None), ("K", "assistant", "Hi.", None), ("D", None, None, "duplicate"), ("D", None, None, "blank"),
    ]
    assert turn_repair.repair_report(turns.limit(0)).collect() == []
