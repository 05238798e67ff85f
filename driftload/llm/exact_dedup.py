"""Exact de-duplication of texts by an extendible-hash index.

Texts are equal when they are identical without white space.  Every text has a
64-bit key, whose first bits lead through a directory to a bucket.  While a bucket
holds more rows than fit, its key range is halved and the directory doubles.
The bucket decides where a row goes: one owner task reads a bucket whole, compares
the bytes of texts with the same key, and chains different ones.

A bucket that cannot be split because one text fills it has several owners.  Each
reduces its share to one entry for each text, and these few entries meet once
more.  The finished index lies on shared files, where rows look up their entry.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import kept_rows, numbered, stored

#: The directory has at most 2**MAX_DEPTH entries.
MAX_DEPTH = 16
#: Rows that fit a bucket; more where the whole directory could not hold the table otherwise.
BUCKET_ROWS = 2_000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without space and U+0009 to U+000D; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def split_buckets(counts: np.ndarray, bucket_rows: int) -> np.ndarray:
    """The bucket of each entry of a full directory, given the rows below each entry.

    A bucket is named by its first entry.  Starting from one bucket for all
    keys, overfull ones are split until they fit or span a single entry.
    """
    bucket = np.zeros(len(counts), np.int64)
    span = len(counts)
    while span > 1:
        rows = np.add.reduceat(counts, np.arange(0, len(counts), span))
        overfull = np.repeat(rows > bucket_rows, span)
        span //= 2
        bucket[overfull] = (np.arange(len(counts)) // span * span)[overfull]
    return bucket


def _directory(entries: DataFrame, bucket_rows: int) -> DataFrame:
    """(prefix, bucket, owners) for every prefix; 2**MAX_DEPTH rows at any size of the table."""
    counts = np.zeros(1 << MAX_DEPTH, np.int64)
    for prefix, n in entries.groupBy("prefix").count().collect():
        counts[prefix] = n
    bucket_rows = max(bucket_rows, 2 * int(counts.sum()) >> MAX_DEPTH)
    bucket = split_buckets(counts, bucket_rows)
    owners = -(-np.bincount(bucket, counts, len(counts)).astype(np.int64)[bucket] // bucket_rows)
    rows = list(zip(range(len(counts)), bucket.tolist(), np.maximum(owners, 1).tolist()))
    return entries.sparkSession.createDataFrame(rows, "prefix int, bucket int, owners long")


def _indexed(docs: DataFrame, id_col: str, text_col: str, bucket_rows: int) -> tuple[DataFrame, DataFrame]:
    """The numbered rows with their keys, and the index: one entry for each different text."""
    bare = without_space(F.col(text_col))
    key = F.xxhash64(bare)
    entries = numbered(
        docs, "dedup",
        key=key, prefix=F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int"), text_sha256=F.sha2(bare, 256),
        n_chars=F.char_length(F.coalesce(F.col(text_col), F.lit(""))),
    )
    doc_id = F.col("row")[id_col]
    order = F.struct((-F.col("n_chars")).alias("n"), doc_id.isNull().alias("no_id"), doc_id.alias("keep_id"), "uid")
    placed = entries.join(F.broadcast(_directory(entries, bucket_rows)), "prefix").select(
        "bucket", F.pmod(F.xxhash64("uid"), "owners").alias("owner"), "owners", "key", "text_sha256",
        without_space(F.col("row")[text_col]).alias("bytes"), order.alias("first"),
    )
    chains = (
        placed.repartition("bucket", "owner")
        .groupBy("bucket", "owner", "owners", "key", "text_sha256", "bytes")
        .agg(F.count("*").alias("group_size"), F.min("first").alias("first"))
    )
    # Only texts of buckets with several owners need to be compared again.
    shared = F.when(F.col("owners") > 1, F.col("bytes"))
    texts = (
        chains.select("key", "text_sha256", "group_size", "first", shared.alias("bytes"))
        .groupBy("key", "text_sha256", "bytes")
        .agg(F.sum("group_size").alias("group_size"), F.min("first").alias("first"))
    )
    return entries, stored(texts.select("key", "text_sha256", "group_size", "first"), "dedup-index")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row for each row of ``docs``: its id, the id that stays of its group, the group's size, whether it stays, and its digest.

    The row with the most characters in the original text stays, then the one
    with the smallest id (null last), then any one of repeated rows.  Null and
    empty texts form one group.
    """
    entries, texts = _indexed(docs.select(id_col, text_col), id_col, text_col, bucket_rows)
    return entries.join(texts, ["key", "text_sha256"]).select(
        F.col("row")[id_col].alias(id_col),
        F.col("first.keep_id").alias("keep_id"),
        "group_size",
        (F.col("uid") == F.col("first.uid")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    entries, texts = _indexed(docs, id_col, text_col, bucket_rows)
    return kept_rows(entries, texts.select("first.uid"))
