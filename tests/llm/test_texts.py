"""Repetition rules, byte-level BPE and token shards against plain versions of the same computation."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftload.llm import byte_bpe, repetition, token_shards
from driftload.llm.text_arrays import Memo
from rows import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def plain_counts(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_repetition_counts_match_a_plain_count(spark):
    docs = odd_documents(spark)
    got = sorted(
        (str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in repetition.repetition_report(docs).collect()
    )
    assert got == sorted((str(r.doc_id), *plain_counts(r.text or "")) for r in docs.collect())


def test_repetition_rules_keep_prose_and_drop_spam(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [prose, "buy now " * 50, prose.replace(" ", "%%% "), "too short", None])
    assert [r.doc_id for r in repetition.keep_passing(docs).collect()] == [1, 3]
    assert repetition.keep_passing(docs).columns == docs.columns
    assert repetition.repetition_report(docs.limit(0)).collect() == []


def plain_verdict(text):
    """Whether repeated lines and n-grams leave a text below every limit."""
    words = WORD.findall(text)
    chars = max(sum(map(len, words)), 1)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    copied = sum(len("".join(WORD.findall(line))) for i, line in enumerate(lines) if line in lines[:i])
    covered = {}
    for n in {8, *repetition.MAX_NGRAM_COVERAGE}:
        grams = Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        covered[n] = {i + k for i in range(len(words) - n + 1) if grams[tuple(words[i : i + n])] > 1 for k in range(n)}
    return (
        len(words) >= 20 and 100 * len(covered[8]) <= 30 * len(words) and copied / chars <= repetition.MAX_LINE_COVERAGE
        and all(sum(len(words[i]) for i in covered[n]) / chars <= limit for n, limit in repetition.MAX_NGRAM_COVERAGE.items())
    )


def test_repetition_verdicts_match_a_plain_count(spark):
    rng = random.Random(8)
    base = [prose(rng, rng.randint(15, 60)) for _ in range(12)]
    texts = [" ".join(rng.choices(base, k=rng.randint(1, 4))) for _ in range(60)] + ["\n".join(rng.choices(base, k=5)) for _ in range(40)]
    docs = odd_documents(spark).unionByName(documents(spark, texts, 500))
    got = sorted((str(r.doc_id), r.kept) for r in repetition.repetition_report(docs).collect())
    assert got == sorted((str(r.doc_id), plain_verdict(r.text or "")) for r in docs.collect())
    assert {kept for _, kept in got} == {True, False}


def test_regular_patterns_are_not_taken_for_equal_lines(spark):
    """Two made-up lines whose sums modulo a power of two are equal for every base."""
    line = "a"
    while len(line) < 4096:
        line += line.translate(str.maketrans("ab", "ba"))
    other = line.translate(str.maketrans("ab", "ba"))
    (row,) = repetition.repetition_report(documents(spark, [f"{line}\n{other}\n{line}"])).collect()
    assert row.n_dup_lines == 1


def test_byte_bpe_ids_equal_those_of_the_reference_library_and_decode_to_the_text(spark):
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    codec = byte_bpe.Codec(ranks)
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(codec.vocabulary)}, special_tokens={}
    )
    docs = odd_documents(spark)
    encoded = byte_bpe.encode_documents(docs, ranks)
    rows = encoded.withColumn("text", byte_bpe.decode_ids(F.col("ids"), ranks)).collect()
    assert sorted((bytes(r.text), r.ids) for r in rows) == sorted(
        ((r.text or "").encode(), plain.encode_ordinary(r.text or "")) for r in docs.collect()
    )
    report = byte_bpe.round_trip_digests(docs, ranks)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert sorted((r.ids_sha256, r.decoded_sha256) for r in report.collect()) == sorted(
        (digest(" ".join(map(str, r.ids)).encode()), digest(bytes(r.text))) for r in rows
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("there_and_back(") == 1
    assert byte_bpe.round_trip_digests(docs.limit(0), ranks).collect() == []


def test_remembered_ids_leave_room_for_other_work_in_the_same_worker():
    codec = byte_bpe.Codec(vocabulary("byte_bpe_50k.tiktoken"))
    halves = [memo.memory for memo in vars(codec).values() if isinstance(memo, Memo)]
    assert len(halves) == 2 and 2 * sum(halves) <= 112 << 20


def test_token_shards_hold_every_document_in_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = odd_documents(spark)
    shards = token_shards.write_shards(docs, str(tmp_path), vocabulary("word_bpe_49k.json").decode(), 2)
    expected, start = [], 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((row.doc_id, len(ids), zlib.crc32(ids.tobytes())))
    got = sorted(token_shards.shard_digests(spark, shards).collect(), key=lambda r: r.start)
    for row in got:
        assert row.start == start
        start += row.n_tokens
    # Rows without an id may stand in any order among themselves.
    order = lambda rows: sorted(rows, key=str)
    assert order((r.key, r.n_tokens, r.ids_crc32) for r in got) == order(expected)
    assert [r.key for r in got] == [key for key, _, _ in expected]

    found = token_shards.read_documents(spark, shards, [5, 4, 10**12, -3]).collect()
    assert sorted(r.key for r in found) == [4, 5, 5]
    assert found[0].ids[-1] == 2


def test_any_characters_get_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_shards.WordEncoder(vocabulary("word_bpe_49k.json").decode())
    rng = random.Random(9)
    letters = "aZİıßẞéÉΣςσŉǰΐ漢字かЖжـא😀́̇"
    texts = ["BELEDİYESİ, ANKARA", "İ.", "ΑΣ, ΑΣ"]
    texts += ["".join(rng.choices(letters + ".,!?'-\"()0 9 ", k=rng.randint(1, 12))) for _ in range(5000)]
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{encoder.width}")
        assert encoder(text) == ids.tobytes(), text


def test_token_shards_of_an_empty_table(spark, tmp_path):
    docs = odd_documents(spark).limit(0)
    shards = token_shards.write_shards(docs, str(tmp_path), vocabulary("word_bpe_49k.json").decode(), 2)
    assert shards == []
    assert token_shards.shard_digests(spark, shards).collect() == []


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_numbers_keys_without_gaps(n):
    keys = np.random.default_rng(n).choice(10**9, n, replace=False) - 5 * 10**8
    assert sorted(token_shards.PerfectHash.of(keys)(keys)) == list(range(n))
