"""The corpus jobs: each reads its tables below a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm import (
    bpe,
    language_id,
    lattice_dedup,
    license_scan,
    minhash_dedup,
    packing,
    pivot_clusters,
    qd_whitening,
    quality_rules,
    source_mix,
    token_lengths,
    toxicity,
)
from tunemart.llm.shared import saved, sound_vectors


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens every context limit keeps."""
    return token_lengths.length_report(token_lengths.encoded_lengths(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted on the labelled ones that are not held out."""
    docs = _documents(spark, folder)
    model = language_id.train(docs.where(~language_id.held_out()))
    return language_id.identify(docs, model).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return lattice_dedup.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model fitted on labelled ones that are not held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~language_id.held_out())))
    return toxicity.score(docs, model).select(
        "doc_id", language_id.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return minhash_dedup.near_duplicates(_documents(spark, folder), least_percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(_documents(spark, folder), file), file)
    return tokens.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_verdicts(_documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with the default weights takes."""
    return source_mix.mix_report(_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return license_scan.license_scan(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands in training sequences of 1024 tokens, with digests of its pieces."""
    encoded = bpe.encode(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    cut = packing.pieces(encoded, limit=1024, end_token=2)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), limit=1024)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of 64 components in eight clusters, with a digest of each final centroid."""
    vectors = sound_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding").where(F.size("embedding") == 64)
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return pivot_clusters.cluster(vectors.select("vec_id", whole.alias("vector"))).withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 decorrelated components of every embedding, one per row, with figures on the fit.

    Embeddings whose length differs from that of most others are left out.
    """
    vectors = sound_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("vector"))
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    model = None if usual is None else qd_whitening.fit(vectors := vectors.where(F.size("vector") == usual["size"]))
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    white = saved(qd_whitening.whiten(vectors, model), "whitened-vectors")
    sums = F.array(*(F.lit(total).cast("bigint") for total in model.sums.tolist()))
    squares = F.zip_with("vector", sums, lambda x, total: (model.count * x - total) * (model.count * x - total))
    deviation = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
    explained = F.array(*map(F.lit, (model.variances / model.total_variance).tolist()))
    return (
        white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
            F.get(explained, "at").alias("explained"), F.lit(qd_whitening.identity_error(white)).alias("identity_error")))
