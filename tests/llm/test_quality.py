"""The quality model on held-out documents, and the pipeline as a whole."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from driftload.llm import quality_model, queries
from rows import odd_documents


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.quality_verdicts(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in rows]
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(rows) > 500 and np.mean(right) > 0.97
    assert np.mean([g > b for g in good for b in bad]) > 0.98


def test_features_are_the_same_alone_and_together():
    texts = ["", None, "In In in 12 %%% word", "é" * 40, "a"]
    together = quality_model.features(pa.array(texts))
    assert all(np.array_equal(x, quality_model.features(pa.array([t], pa.string()))[0]) for x, t in zip(together, texts))
    assert quality_model.features(pa.array([], pa.string())) == []


def test_odd_rows_and_missing_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0)], "doc_id long, quality int")
    rows = quality_model.quality_scores(docs, quality_model.train(docs, labels)).collect()
    assert len(rows) == docs.count() and all(r.predicted == 1 for r in rows)
    rows = quality_model.quality_scores(docs, quality_model.train(docs, labels.limit(0))).collect()
    assert {r.score for r in rows} == {0.5}


def test_pipeline_keeps_columns_and_encodes_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = docs.count()
    assert 0.6 * n < left < n
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "ids"]
    assert encoded.select(F.count_distinct("doc_id")).first()[0] <= left
