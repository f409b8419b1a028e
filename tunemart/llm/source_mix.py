"""Mixing sources to target weights by repeating or thinning out their documents.

The words of every source give it a repetition rate.  A document is taken
floor(rate) times, and once more with the fractional part as probability, drawn
from a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.llm.shared import saved

WORD = r"[^\x20\x09-\x0D]+"

# Weights of the sources in code point order (null last), repeated as often as needed.
WEIGHTS = (3, 1, 2)
# The mix is so many times as large as all sources together, and takes no source more often than this.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

# The draws of each source come from whichever of so many seeds lands nearest its target.
SEEDS = 32

# Up to so many sources, their rates (about 60 bytes each) are sent to every task.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The words that the mix should take from each source.

    ``sizes`` has the columns source and size.  Returns source, source_size and
    target.  Every source gets its weight's part of the total, but at most
    MAX_REPEATS times its size; what it cannot use goes to the others by weight.
    With the sources ordered by cap over weight, the common level of the ones
    below their cap is the highest that any number of capped sources would give.
    """
    by_name, by_cap, all_rows = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("fill", F.asc_nulls_last("source")), Window.partitionBy()
    capped = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    open_ones = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(all_rows) * total_share
    return (
        sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
        .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_REPEATS)).withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))) / F.sum("weight").over(open_ones))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(all_rows)))
        .select("source", "source_size", "target"))


def _draw(seed: Column, id_column: Column) -> Column:
    """A number from 0 to 1 that depends only on the seed and the id."""
    return F.shiftrightunsigned(F.xxhash64(seed, id_column), 11) / float(2**53)


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "rated_source")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    return rows.join(rates, F.col("source").eqNullSafe(F.col("rated_source")), "left").drop("rated_source")


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """doc_id, source and size (words; 0 for a null text) of every document, saved for the steps that follow."""
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")
    return saved(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), size.alias("size")), "sizes")


def source_rates(sizes: DataFrame) -> DataFrame:
    """source, source_size, target, rate and seed of every source; a source without words has rate 0."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = saved(source_targets(sizes).withColumn("rate", rate), "rates")
    part = F.col("rate") - F.floor("rate")
    tried = _with_rates(sizes, rates).groupBy("source").agg(
        *(F.sum(F.when(_draw(F.lit(seed), F.col("doc_id")) < part, F.col("size")).otherwise(0)).alias(f"s{seed}") for seed in range(SEEDS)),
        F.first(part * F.col("source_size")).alias("wanted"))
    best = F.array_min(F.array(*(F.struct(F.abs(F.col(f"s{seed}") - F.col("wanted")).alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS))))
    return saved(_with_rates(tried.select("source", best["seed"].alias("seed")), rates), "seeded-rates")


def copies() -> Column:
    """How often a document is taken, from its doc_id and its source's rate and seed."""
    whole = F.floor("rate")
    return (whole + F.when(_draw(F.col("seed"), F.col("doc_id")) < F.col("rate") - whole, 1).otherwise(0)).cast("int")


def mix_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of every document.

    Returns one row per document: doc_id, size, source_size, target (of its
    source) and taken (words taken, repeats counted).  Rows that share an id and
    source are taken equally often.
    """
    sizes = document_sizes(docs, id_column, text_column, source_column)
    return _with_rates(sizes, source_rates(sizes)).select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    rates = source_rates(document_sizes(docs, id_column, text_column, source_column))
    keyed = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"))
    repeated = _with_rates(keyed, rates).select("row", F.explode(F.array_repeat(F.lit(1), copies())))
    return repeated.select("row.*")
