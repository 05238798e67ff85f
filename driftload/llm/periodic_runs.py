"""Periodic runs: stretches of words that repeat with a short period, as looping generators and broken pages leave them.

A pair of equal word sequences at distance p, which neither the word before nor
the word behind extends, is called maximal.  Where the sequences are long
against p they overlap, and the stretch that both cover is a run of period p
whose ends are known at once.  The pairs come from the tree of LCP intervals
over the suffix array, walked from the leaves: each interval lists the starts
of its common prefix in text order, each in the class of the word to its left,
and when two intervals join, neighbours from different classes are the maximal
pairs.  Farther starts need no look, as they can only repeat a period.

Every pair shares a few words at least, so only stretches whose short n-grams
recur within the stretch enter the suffix array.  Ordinary prose has none.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts whose words are sorted together; bounds memory, as a longer text comes alone.
BLOCK_BYTES = 1 << 21
#: From so many starts on, two lists are merged by sorting instead of one by one.
MERGE_FROM = 24

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers pairs in their order, equal pairs alike."""
    return np.unique(first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def _shared_words(min_words: int, min_repeats: int) -> int:
    """Words that the two sequences behind any run have in common at least."""
    return min(max(min_words - period, (min_repeats - 1) * period) for period in range(1, min_words + 1))


def _stretches(words: np.ndarray, text_of: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(first, end) of stretches in one text whose ``width``-grams all recur in the text, some of them in the stretch."""
    if len(words) <= width:
        return
    grams, have = words, 1
    while have < width:
        step = min(have, width - have)
        grams = _ranks(grams[:-step], grams[step:])
        have += step
    inside = np.flatnonzero(text_of[: len(grams)] == text_of[width - 1 :])
    keys = _ranks(grams[inside], text_of[inside])
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    earlier, later = inside[order[:-1][again]], inside[order[1:][again]]
    recurs = np.zeros(len(words) + 1, bool)
    recurs[earlier] = recurs[later] = True
    edges = np.flatnonzero(np.diff(recurs, prepend=False))
    firsts, ends = edges[::2], edges[1::2]
    place = np.searchsorted(firsts, earlier, "right") - 1
    for k in np.unique(place[later < ends[place]]):
        yield firsts[k], ends[k] + width - 1


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and the number of words each suffix shares with the one before it.

    Sorts by prefixes of doubling length; their ranks then give the shared
    words in as many steps.
    """
    levels, width = [words], 1
    while levels[-1].max(initial=0) < len(words) - 1:
        last = levels[-1]
        levels.append(_ranks(last, np.concatenate([last[width:] + 1, np.zeros(min(width, len(last)), last.dtype)])))
        width *= 2
    order = np.argsort(levels[-1])
    shared = np.zeros(len(words), np.int64)
    for level in reversed(levels[:-1]):
        width //= 2
        a, b = order[:-1] + shared[1:], order[1:] + shared[1:]
        open_ends = np.maximum(a, b) < len(words)
        same = np.zeros(len(a), bool)
        same[open_ends] = level[a[open_ends]] == level[b[open_ends]]
        shared[1:][same] += width
    return order, shared


def _maximal_pairs(order: list[int], shared: list[int], left: list[int], width: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the stretch behind every maximal pair close enough for a run."""
    found = []

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        small, large = sorted((one, other), key=len)
        reach = depth // (min_repeats - 1)
        for start in small:
            at = bisect_left(large, start)
            for a, b in ([(large[at - 1], start)] if at else []) + ([(start, large[at])] if at < len(large) else []):
                if b - a <= reach and left[a] != left[b]:
                    found.append((a, b - a + depth, b - a))
        if len(small) >= MERGE_FROM:
            return sorted(large + small)
        for start in small:
            insort(large, start)
        return large

    intervals, starts = [], [order[0]] if order else []
    for start, depth in zip([*order[1:], None], [*shared[1:], 0]):
        while intervals and intervals[-1][0] >= depth:
            parent, listed = intervals.pop()
            starts = join(listed, starts, parent)
        if depth >= width:
            intervals.append((depth, starts))
        starts = [start]
    return found


def find_runs(words: np.ndarray, text_of: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs in numbered words, by start, then period.

    ``text_of`` names each word's text, in ascending order; no run leaves its text.
    """
    width = _shared_words(min_words, min_repeats)
    parts = list(_stretches(words, text_of, width))
    if not parts:
        return np.zeros((0, 3), np.int64)
    # A number of its own ends each stretch, and words of different stretches never equal.
    places = np.concatenate([np.append(np.arange(a, b), -1) for a, b in parts])
    stretch = np.repeat(np.arange(len(parts)), [b - a + 1 for a, b in parts])
    numbers = _ranks(stretch, np.where(places < 0, 0, words[places] + 1))
    order, shared = _suffixes(numbers)
    left = np.append(-1, numbers[:-1]).tolist()
    runs = np.array(_maximal_pairs(order.tolist(), shared.tolist(), left, width, min_repeats), np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] >= min_words]
    # A run shows at every multiple of its period; the smallest one is its own.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]]
    runs[:, 0] = places[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about BLOCK_BYTES together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_BYTES, "right")))
        yield texts[at:end]
        at = end


def _collapse(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    flat, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    runs = find_runs(flat.dictionary_encode().indices.to_numpy(zero_copy_only=False), text_of, min_words, min_repeats)

    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_begins = np.concatenate([[0], np.cumsum(kept)])[begins]
    joined = pc.binary_join(pa.LargeListArray.from_arrays(kept_begins, flat.filter(pa.array(kept))), pa.scalar(" ", flat.type))

    owner = text_of[runs[:, 0]]
    fields = [pa.array(column) for column in (runs[:, 0] - begins[owner], runs[:, 1], runs[:, 2])]
    found = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))
    )
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), found, joined.cast(pa.string())], ["n_words", "runs", "collapsed"])


def collapse_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct of ``n_words``, the ``runs`` of each whole text and the ``collapsed`` text.

    A run is a longest stretch of words with smallest period p, of at least
    ``min_words`` words and ``min_repeats`` periods; ``start`` counts words from
    zero.  The collapsed text has each run's first period only, its words
    joined by single spaces.  A null or empty text has no runs and an empty result.
    """

    @F.arrow_udf(f"struct<n_words: bigint, runs: {RUNS}, collapsed: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        parts = [_collapse(some, min_words, min_repeats) for some in _portions(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))

    return collapse(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Every row of ``docs`` gives one row.  Of equally long runs the first counts,
    then that of the smaller period; without runs its columns are null.
    """
    found = docs.select(F.col(id_col), collapse_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run.length).alias("rank"), run.start, run.length, run.period)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
