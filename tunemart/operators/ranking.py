"""Top-k lists.

Counting is a hash aggregate with a map-side partial step, so a hit song's
plays collapse inside each task before the shuffle; the ordered limit runs as
``TakeOrderedAndProject``.  Names are attached after the limit, to k rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_top(counts: DataFrame, key: str, count_name: str, k: int = 10) -> DataFrame:
    """The k rows with the largest counts, ties by key ascending, ranked 1..k."""
    top = counts.orderBy(F.desc(count_name), F.asc(key)).limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(key)))
    return top.select(rank.alias("rank"), key, F.col(count_name).cast("bigint").alias(count_name))


def top_counts(df: DataFrame, key: str, k: int = 10, count_name: str = "plays") -> DataFrame:
    """The k keys with most rows, ties broken by key ascending, ranked 1..k."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return rank_top(counts, key, count_name, k)


def with_names(top: DataFrame, current: DataFrame, key: str, name: str) -> DataFrame:
    """Attach the current name to a top-k list.

    The k ids are broadcast (their size is bounded by k) to pick the matching
    rows out of the current versions without shuffling that table.
    """
    names = current.select(key, name).join(F.broadcast(top.select(key)), key, "left_semi")
    return top.join(names, key, "left")


def top_per_group(df: DataFrame, group: str, key: str, k: int = 10, count_name: str = "plays") -> DataFrame:
    """The k most frequent keys of every group, ranked 1..k within it.

    A ``row_number() <= k`` filter lets Spark insert a partial window-group
    limit before the exchange, so each task ships at most k rows per group.
    """
    counts = df.groupBy(group, key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.desc(count_name), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select(group, "rank", key, count_name)
    )


def approx_top(df: DataFrame, key: str, k: int = 10, error: float = 1e-5) -> DataFrame:
    """The k keys with most rows and their estimated counts, from one pass.

    Counts are off by at most about ``error`` of all rows: by less than 1% for a key
    that has a thousandth of them, with the default.  Every task keeps a frequent-items
    sketch whose size follows from ``error`` alone, and the sketches are merged.  Up to
    that many different keys, counts are exact.
    """
    tracked = math.ceil(3.5 / error)
    top = df.where(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(key), F.col("count").cast("double").alias("est_plays"))


def most_recent(df: DataFrame, ts: str, tie: str, n: int) -> DataFrame:
    """The n newest rows by ``ts`` (ties by ``tie`` ascending), ranked from 1."""
    top = df.orderBy(F.desc(ts), F.asc(tie)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(ts), F.asc(tie)))
    return top.select(rank.alias("rank"), *df.columns)
