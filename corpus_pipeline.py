"""From raw documents to encoded training text, in five steps.

Each step takes the documents that the one before kept, writes its result as
Parquet in the shared folder and hands that on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm import bpe, language_id, minhash_dedup, quality_rules, source_mix
from tunemart.llm.jobs import tokenizer_file
from tunemart.llm.shared import saved


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; where none is labelled, nothing can be learned and all stay."""
    model = language_id.train(docs)
    return docs if model.languages == [language_id.UNDETERMINED] else language_id.accepted(docs, model)


def well_made(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.well_made(docs)


def deduplicated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whether or not ids are missing or repeated."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row_key"), whole), "numbered-documents")
    groups = minhash_dedup.near_duplicates(rows.select("row_key", "row.text"), "row_key", least_percent=80)
    return rows.join(groups.where("not kept").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return source_mix.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; the result holds doc_id and tokens."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identified),
    ("quality", well_made),
    ("near_duplicates", deduplicated),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents below a folder; returns their tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
