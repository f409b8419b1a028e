"""The corpus pipeline as a whole, and at its edges."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tunemart.llm import minhash_dedup

KIND = "doc_id bigint, text string, lang string, source string, row_key string, row string"


def test_all_steps_run_over_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "tokens"]
    assert 0.5 * docs.count() < tokens.select("doc_id").distinct().count() < docs.count()
    assert tokens.where("octet_length(tokens) = 0").isEmpty() and tokens.join(docs, "doc_id", "left_anti").isEmpty()


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(i, f"text number {i}", None, "a", None, None) for i in range(50)], KIND)
    assert corpus_pipeline.identified(spark, docs, "").count() == 50


def test_columns_named_like_the_keys_of_a_step_keep_their_values(spark):
    rows = [(1, "the same words again and again", None, "a", "x", "y"), (2, "the same words again and again", None, "a", "x", "y"), (3, None, None, None, "z", None)]
    kept = corpus_pipeline.deduplicated(spark, spark.createDataFrame(rows, KIND), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "row_key", "row"]
    assert sorted((r.row_key, r.row or "") for r in kept.collect()) == [("x", "y"), ("z", "")]


def test_buckets_of_long_texts_are_cut_by_their_size(spark, monkeypatch):
    """Groups come out the same, however few shingles a block may have."""
    words = [f"w{i}" for i in range(400)]
    random = np.random.default_rng(9)
    texts = [" ".join(np.where(random.random(400) < share, "new", words)) for share in (0.0, 0.005, 0.01, 0.03, 0.05) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = sorted(minhash_dedup.near_duplicates(docs).collect())
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(minhash_dedup, "BUNDLE_SHINGLES", 4_000)
    assert sorted(minhash_dedup.near_duplicates(docs).collect()) == whole
