"""Text quality by a support vector machine on naive Bayes features.

A text is described by which n-grams it has: of bytes, and of word shapes
(case, symbols, digits, repetition of the word before).  Each indicator is
scaled by how much more often the n-gram occurs in good than in bad texts.  A
linear hinge-loss model on these is fitted by dual coordinate descent.

Training uses a bounded sample of the labelled texts; scoring covers every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import TextBlock, text_blocks

#: Labelled texts used for training at most; those whose ids hash lowest.
TRAINING_TEXTS = 4000
FEATURE_BITS = 16
BYTES_EACH = 3
SHAPES_EACH = 3
#: Texts with a score from here on count as good.
THRESHOLD = 0.3

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - FEATURE_BITS)
_KIND = np.zeros(256, np.uint8)
_KIND[list(range(65, 91))] = 1
_KIND[list(range(48, 58))] = 2
_KIND[list(b"#*$%&|<>!?@^~_=+{}[]\\/")] = 4


def _shapes(block: TextBlock) -> np.ndarray:
    """A small number for each word: capitals, digits and symbols in it, its length, and whether it repeats the word before."""
    has = lambda kind: np.concatenate([[0], np.cumsum(_KIND[block.data] == kind)])
    count = lambda sums: sums[block.word_ends] - sums[block.word_starts]
    capitals, digits, symbols = (count(has(kind)) for kind in (1, 2, 4))
    words = block.hashes(block.word_starts, block.word_ends)
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    length = np.minimum(block.word_ends - block.word_starts, 15) // 4
    return np.minimum(capitals, 2) + 3 * (digits > 0) + 6 * np.minimum(symbols, 2) + 18 * length + 72 * again


def features(texts: pa.Array) -> list[np.ndarray]:
    """The different n-grams of each text as sorted numbers below 2**FEATURE_BITS."""
    found, seen = [], np.zeros(1 << FEATURE_BITS, bool)
    for block in text_blocks(texts):
        hashed = []
        for codes, length, salt in ((block.data, BYTES_EACH, 1), (_shapes(block), SHAPES_EACH, 2)):
            codes, rolling = codes.astype(np.uint64) + np.uint64(1), np.full(len(codes), salt, np.uint64)
            for n in range(length):
                rolling = rolling[: len(codes) - n] * np.uint64(1024) + codes[n:]
            hashed.append((rolling * _STEP >> _SHIFT).astype(np.int32))
        for i in range(block.n):
            for ids, offsets, length in zip(hashed, (block.offsets, block.word_offsets), (BYTES_EACH, SHAPES_EACH)):
                seen[ids[offsets[i] : max(offsets[i], offsets[i + 1] - length + 1)]] = True
            found.append(np.flatnonzero(seen).astype(np.int32))
            seen[found[-1]] = False
    return found


def fit(examples: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 15, seed: int = 0) -> np.ndarray:
    """Weights of all n-grams, and last the bias.

    Without examples of both classes every text gets the same score: high if
    all are good, low if all are bad, even if there are none.
    """
    size = 1 << FEATURE_BITS
    if len(set(good.tolist())) < 2:
        return np.append(np.zeros(size), 0.0 if not len(good) else 4.0 * (2 * good[0] - 1))
    counts = np.ones((2, size))
    for ids, label in zip(examples, good.astype(int)):
        counts[label, ids] += 1
    counts /= counts.sum(1, keepdims=True)
    ratios = np.append(np.log(counts[1] / counts[0]), 1.0)

    sign = np.where(good > 0, 1.0, -1.0)
    limit = cost * np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    rows = [(np.append(ids, size), np.append(ratios[ids] / max(1, len(ids)) ** 0.5, 1.0)) for ids in examples]
    norms = [float(x @ x) for _, x in rows]
    weights, alpha, order = np.zeros(size + 1), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            ids, x = rows[i]
            step = (1 - sign[i] * (weights[ids] @ x)) / norms[i]
            new = min(max(alpha[i] + step, 0.0), limit[i])
            if new != alpha[i]:
                weights[ids] += (new - alpha[i]) * sign[i] * x
                alpha[i] = new
    return weights * np.append(ratios[:-1], 1.0)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Fit on at most ``TRAINING_TEXTS`` rows of ``labels``; rows without an id or label are left out."""
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col, "label").limit(TRAINING_TEXTS)
    ngrams = F.arrow_udf(lambda texts: pa.array(features(texts), pa.list_(pa.int32())), "array<int>")
    examples = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    table = examples.select(id_col, "label", ngrams(F.col(text_col)).alias("ngrams")).toArrow().sort_by(id_col)
    rows = [ids.values.to_numpy() for ids in table["ngrams"].combine_chunks()] if len(table) else []
    return fit(rows, table["label"].to_numpy().astype(float))


def score(text: Column, weights: np.ndarray) -> Column:
    """From 0 to 1, higher for better texts; null counts as an empty text."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        margins = [weights[ids].sum() / max(1, len(ids)) ** 0.5 + weights[-1] for ids in features(texts)]
        return pa.array(1 / (1 + np.exp(-2 * np.array(margins, float))), pa.float64())

    return scores(text)


def quality_scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, score and the class predicted."""
    scored = docs.select(F.col(id_col), score(F.col(text_col), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
