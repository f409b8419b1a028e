"""Token counts of a corpus under every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.llm import bpe
from tunemart.llm.shared import saved

# Lengths are summed in blocks of so many, so that no window holds all of them.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """The number of tokens of every whole text, as the column length; 0 for a null text."""
    encoded = bpe.encode(docs.select(F.lit(0).alias("doc_id"), F.col(text_column).alias("text")), tokenizer_file)
    return encoded.select((F.octet_length("tokens") / 4).cast("bigint").alias("length"))


def length_report(lengths: DataFrame) -> DataFrame:
    """Suffix sums over the histogram of the column length.

    Returns one row per length that occurs: length, documents (of just this
    length), documents_from and tokens_from (of this length or longer),
    truncated_tokens (what is left of the corpus if every document is cut to
    this length) and share_within (share of documents that fit).  Null lengths
    are left out; no row gives no row.
    """
    histogram = saved(lengths.where("length is not null").groupBy("length").agg(F.count("*").alias("documents")), "length-histogram")
    histogram = histogram.withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn("tokens", F.col("length") * F.col("documents"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("documents_beyond"), F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_beyond"),
        F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("all_tokens"))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        histogram.withColumn("d", F.sum("documents").over(inside)).withColumn("t", F.sum("tokens").over(inside)).join(blocks, "block")
        .withColumn("documents_from", F.col("d") + F.col("documents_beyond")).withColumn("tokens_from", F.col("t") + F.col("tokens_beyond"))
        .select(
            "length", "documents", "documents_from", "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")).alias("truncated_tokens"),
            ((F.col("all_documents") - F.col("documents_from") + F.col("documents")) / F.col("all_documents")).alias("share_within")))


def truncated_total(report: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to any ``limit``, also one that no document has."""
    kept = F.when(F.col("length") < limit, F.col("length")).otherwise(limit)
    return report.agg(F.sum(kept * F.col("documents"))).first()[0] or 0


def length_quantile(report: DataFrame, share: float) -> int | None:
    """The least length within which at least ``share`` of the documents fit."""
    return report.where(F.col("share_within") >= share).agg(F.min("length")).first()[0]
