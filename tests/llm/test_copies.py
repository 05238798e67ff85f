"""Exact and near de-duplication, components and source mixing against plain versions of the same computation."""

import random
import re

import numpy as np
import pytest
import xxhash

from driftload.llm import exact_dedup, near_dedup, source_mix
from driftload.llm.components import connected_components
from rows import documents, odd_documents, prose


def roots(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_exact_copies_match_a_plain_grouping(spark):
    docs = odd_documents(spark)
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append(r)
    expected = []
    for rows in groups.values():
        first = min(rows, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        expected += [(str(r.doc_id), str(first.doc_id), len(rows)) for r in rows]
    got = exact_dedup.copy_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == sorted(expected)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact_dedup.copy_groups(docs.limit(0)).collect() == []


def test_a_text_that_fills_buckets_has_several_owners(spark):
    texts = ["same text"] * 60 + ["same  text "] * 5 + [f"text {n % 40}" for n in range(80)]
    docs = documents(spark, texts, 0)
    plain = {}
    for row in docs.collect():
        plain.setdefault("".join(row.text.split()), []).append((-len(row.text), row.doc_id))
    expected = {doc_id: (min(group)[1], len(group)) for group in plain.values() for _, doc_id in group}
    for bucket_rows in (1, 7, 1000):
        got = exact_dedup.copy_groups(docs, bucket_rows=bucket_rows).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == expected and len(got) == len(texts)
        assert exact_dedup.drop_copies(docs, bucket_rows=bucket_rows).count() == len(plain)


def test_buckets_split_until_they_fit():
    counts = np.array([5, 5, 0, 1, 100, 0, 0, 0])
    assert exact_dedup.split_buckets(counts, 6).tolist() == [0, 1, 2, 2, 4, 5, 6, 6]
    assert exact_dedup.split_buckets(counts, 1000).tolist() == [0] * 8


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    long = [prose(rng, 600).split() for _ in range(4)]
    edited = []
    for words in long:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            edited.append(" ".join(copy))
    docs = odd_documents(spark).unionByName(documents(spark, edited, 1000))
    known = [(r.doc_id, plain_fingerprint(r.text or "")) for r in docs.collect()]
    prints = {p for _, p in known}
    root = roots([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2], prints)
    assert len(set(root.values())) < len(prints)
    smallest = {}
    for doc_id, p in known:
        if doc_id is not None:
            smallest[root[p]] = min(doc_id, smallest.get(root[p], doc_id))
    got = near_dedup.near_copy_groups(docs).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={d}, fingerprint='{p:016x}', component_id={smallest.get(root[p])})" for d, p in known
    )
    kept = near_dedup.drop_near_copies(docs)
    assert kept.count() == len(set(root.values())) and kept.columns == docs.columns
    assert near_dedup.near_copy_groups(docs.limit(0)).collect() == []


def test_links_connect_fingerprints_up_to_two_bits_apart(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for c in centres for _ in range(15)}
    signed = {p - (p >> 63 << 64): p for p in prints}
    links = near_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links)
    assert roots([(signed[r.a], signed[r.b]) for r in links], prints) == roots(close, prints)


def test_fingerprints_are_linked_without_sending_all_cells_to_every_machine(spark):
    # A table whose size Spark knows and takes for small, though each fingerprint has 33 cells.
    links = near_dedup.fingerprint_links(spark.range(20_000).selectExpr("xxhash64(id) as fingerprint"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    pairs += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    nodes = {n for pair in pairs for n in pair}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in nodes} == roots(pairs, nodes)


def test_targets_stop_at_twice_the_size_and_share_the_rest():
    targets = source_mix.source_targets({"a": 100, "b": 100, "c": 1000, None: 10})
    assert targets["a"] == 200 and targets["b"] == 200 and targets[None] == 20
    assert sum(targets.values()) == pytest.approx(1.5 * 1210)


def test_words_flow_to_overlapping_sources_and_repeat_as_little_as_needed():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 100}
    assert source_mix.route_words(patterns, {"a": 150.0, "b": 150.0}) == {p: pytest.approx(100) for p in patterns}
    taken = source_mix.route_words(patterns, {"a": 50.0, "b": 300.0})
    assert sum(taken.values()) == pytest.approx(350) and taken["b",] + taken["a", "b"] >= 300 - 1e-6


def test_small_sources_keep_their_words_beside_huge_ones():
    sizes = {"a": 10**12, "b": 3, "c": 10**12 + 1, None: 700}
    targets = source_mix.source_targets(sizes)
    taken = source_mix.route_words({(name,): words for name, words in sizes.items()}, targets)
    assert taken == {(name,): round(words) for name, words in targets.items()}
    assert taken["b",] == 6 and taken[None,] == 1400


def test_mix_meets_its_targets_and_is_repeatable(spark):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, rng.randint(1, 60)) for _ in range(800)]).unionByName(odd_documents(spark).where("doc_id < 12"))
    report = source_mix.mix_report(docs)
    rows = report.collect()
    by_target = {}
    for r in rows:
        assert r.taken <= 2 * r["size"]
        by_target.setdefault((r.source_size, r.target), []).append(r)
    assert len(by_target) == 3
    for (size, target), some in by_target.items():
        assert sum(r["size"] for r in some) == size
        assert abs(sum(r.taken for r in some) - target) <= max(r["size"] for r in some)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_report(docs.repartition(3)).collect()))
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == pytest.approx(sum(r.taken for r in rows), rel=0.02)
    assert source_mix.mix_report(docs.limit(0)).collect() == []


def test_rows_without_an_id_are_ordered_in_many_parts(spark):
    # Made up for the test: half of the texts differ, half are the same.
    texts = spark.range(0, 4000, 1, 8).selectExpr("cast(null as long) doc_id", "if(id % 2 = 0, 'the same', concat('text ', id)) text", "'a' source")
    rows, placed, _, _ = source_mix._mixed(texts, "doc_id", "text", source_mix._sources(texts, "source"), 0.7, (1.0,), 2, 0)
    assert rows.select("part").distinct().count() > 1000
    assert rows.groupBy("pattern", "part", "order", "task").count().agg({"count": "max"}).first()[0] <= 250
    assert rows.join(placed, "uid").selectExpr("sum(size * copies)").first()[0] == pytest.approx(0.7 * 8000, abs=2)
    report = lambda docs: sorted(map(str, source_mix.mix_report(docs, share=0.7).collect()))
    assert report(texts) == report(texts.repartition(3))


def test_mixing_never_shuffles_the_texts(spark):
    docs = documents(spark, [f"text number {i}" for i in range(50)])
    for mixed in (source_mix.mix_sources(docs), source_mix.mix_report(docs)):
        assert "hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_mix_of_documents_with_several_sources(spark):
    docs = spark.createDataFrame(
        [(i, "some words here", s) for i, s in enumerate([["a"], ["b", "a"], ["b"], [], None] * 20)], "doc_id long, text string, source array<string>"
    )
    rows = source_mix.mix_report(docs, share=1.0, weights=(1.0,)).collect()
    assert len(rows) == 100 and {r.source_size for r in rows} == {120}
    assert all(r.taken <= 6 for r in rows)
