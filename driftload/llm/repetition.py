"""Quality rules on repetition: how much of a text lies inside word n-grams and lines that it repeats.

Rolling hashes of several n-gram lengths are computed with numpy over whole
texts, a block of texts at a time.  A text that repeats itself (menus, spam,
broken extraction) has most of its characters inside repeated n-grams; prose
has almost none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import TextBlock, repeated, text_blocks

#: Largest share of a text's word characters inside repeated n-grams, by n-gram length in words.
MAX_NGRAM_COVERAGE = {3: 0.6, 5: 0.4, 8: 0.3, 10: 0.3}
#: Largest share of a text's word characters inside lines that stand earlier in it.
MAX_LINE_COVERAGE = 0.4
MIN_WORDS = 20
MAX_REPEATED_WORDS_PERCENT = 30
WINDOW = 8

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_NGRAM_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_coverage double"


def _ngram_cover(block: TextBlock, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each length n, the words inside an n-gram that its text has twice or more (the first one included)."""
    words = block.hashes(block.word_starts, block.word_ends)
    rows = np.repeat(np.arange(block.n), np.diff(block.word_offsets))
    cover, rolling = {}, words
    for n in range(2, max(lengths) + 1):
        rolling = rolling[:-1] * _NGRAM_STEP + words[n - 1 :] if len(words) >= n else words[:0]
        if n not in lengths:
            continue
        starts = np.flatnonzero(rows[: len(rolling)] == rows[n - 1 :]) if len(rolling) else np.zeros(0, np.int64)
        starts = starts[repeated(rolling[starts], rows[starts])]
        change = np.zeros(len(words) + 1, np.int32)
        change[starts] += 1
        change[starts + n] -= 1
        cover[n] = np.cumsum(change[:-1]) > 0
    return cover


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and the word characters in them."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    ends = np.append(starts, len(block.data))[1:]
    ends = ends - (block.data[ends - 1] == 10)
    first, last = np.searchsorted(block.word_starts, starts), np.searchsorted(block.word_starts, ends)
    full = last > first
    starts, ends, rows, first, last = starts[full], ends[full], rows[full], first[full], last[full]
    hashes = block.hashes(starts, ends)
    order = np.lexsort((starts, hashes, rows))
    copy = np.zeros(len(starts), bool)
    copy[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    chars = np.concatenate([[0], np.cumsum(block.code_points(block.word_starts, block.word_ends))])
    return (
        np.bincount(rows[copy], minlength=block.n),
        np.bincount(rows[copy], (chars[last] - chars[first])[copy], minlength=block.n),
    )


def _measures(texts: pa.Array, lengths: tuple[int, ...]) -> list[np.ndarray]:
    parts = []
    for block in text_blocks(texts):
        cover = _ngram_cover(block, tuple(sorted({*lengths, WINDOW})))
        chars = block.code_points(block.word_starts, block.word_ends)
        in_words = block.per_text(chars, block.word_offsets)
        copies, copied = _lines(block)
        share = lambda part, whole=np.maximum(in_words, 1): part / whole
        parts.append([
            np.diff(block.word_offsets),
            in_words,
            block.per_text(_IS_SYMBOL[block.data], block.offsets),
            copies,
            block.per_text(cover[WINDOW], block.word_offsets),
            share(copied),
            *(share(block.per_text(chars * cover[n], block.word_offsets)) for n in lengths),
        ])
    if not parts:
        return [np.zeros(0)] * (6 + len(lengths))
    return [np.concatenate(column) for column in zip(*parts)]


def repetition_measures(text: Column, lengths: tuple[int, ...] = tuple(MAX_NGRAM_COVERAGE)) -> Column:
    """A struct of word, symbol and line counts, and the share of characters inside repeated lines and n-grams.

    Fields: those of ``MEASURES``, then ``coverage_<n>`` for each length.  A
    null or empty text has zero everywhere.
    """
    schema = ", ".join([MEASURES, *(f"coverage_{n} double" for n in lengths)])
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.float64() for field in schema.split(", ")]

    @F.arrow_udf(f"struct<{', '.join(f.replace(' ', ': ') for f in schema.split(', '))}>")
    def measure(texts: pa.Array) -> pa.Array:
        columns = _measures(texts, lengths)
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds)], names
        )

    return measure(text)


def fails_base(m: Column) -> Column:
    """Too short, or too many words inside repeated 8-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * m["n_words"])


def passes(m: Column, max_coverage: dict[int, float] = MAX_NGRAM_COVERAGE) -> Column:
    """True for a text that no rule rejects."""
    good = ~fails_base(m) & (m["line_coverage"] <= MAX_LINE_COVERAGE)
    for n, limit in max_coverage.items():
        good &= m[f"coverage_{n}"] <= limit
    return good


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's counts and verdict.

    Every row of ``docs`` gives one row, repeated and null ids included.  A
    null or empty text has zero counts and fails.
    """
    m = F.col("m")
    measured = docs.select(F.col(id_col), repetition_measures(F.col(text_col)).alias("m"))
    return measured.select(id_col, "m.*", fails_base(m).alias("base_failed"), passes(m).alias("kept"))


def keep_passing(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    return docs.where(passes(repetition_measures(F.col(text_col))))
