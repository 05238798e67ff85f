"""The operations applied to the tables ``documents``, ``labels`` and ``pages`` of a folder.

Each function takes (spark, sf_dir) and returns the full result as a DataFrame.
Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, exact_dedup, main_text, near_dedup, quality_model, repetition, source_mix, token_shards, url_filter, web_archive
from .work import new_folder, send_package, stored

#: Path rules of the web crawl; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
ARCHIVE_DATE = "2025-01-01T00:00:00Z"
#: Id written behind each document in token shards.
END_ID = 2
#: Labelled documents with this remainder of the id's checksum are left for evaluation.
FOLDS, HELD_OUT = 5, 0


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary(name: str) -> bytes:
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them, and give the digests of both."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip_digests(_table(spark, sf_dir, "documents"), ranks)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by path rules and by its host's standing in the link graph."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure repetition in every document and decide whether it is kept."""
    return repetition.repetition_report(_table(spark, sf_dir, "documents"))


def token_shard_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to indexed binary shards, then read each document back by its key."""
    folder = new_folder(spark, "token-shards")
    tokenizer = _vocabulary("word_bpe_49k.json").decode()
    shards = token_shards.write_shards(_table(spark, sf_dir, "documents"), folder, tokenizer, END_ID)
    return token_shards.shard_digests(spark, shards).withColumnRenamed("key", "doc_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, then look each one up in the capture index and read it back."""
    pages = _table(spark, sf_dir, "pages")
    shards = web_archive.write_archive(pages, new_folder(spark, "web-archive"), ARCHIVE_DATE)
    return web_archive.read_captures(shards, pages)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labelled documents that are not held out."""
    docs = _table(spark, sf_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    weights = quality_model.train(docs, _table(spark, sf_dir, "labels").where(fold != HELD_OUT))
    scored = quality_model.quality_scores(docs, weights)
    return scored.select("doc_id", (fold == HELD_OUT).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_pages(_table(spark, sf_dir, "pages"), main_text.train())


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose texts are equal without white space and mark the one that stays."""
    return exact_dedup.copy_groups(_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within two bits."""
    return near_dedup.near_copy_groups(_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose how often each document is taken so that sources reach their target weights."""
    return source_mix.mix_report(_table(spark, sf_dir, "documents"))


def keep_repetition_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the repetition rules reject."""
    return repetition.keep_passing(docs)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target weights."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document."""
    return byte_bpe.encode_documents(docs, _vocabulary("byte_bpe_50k.tiktoken"))


def run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Apply (name, function) stages to ``documents``; each one's result is written and read again before the next."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
