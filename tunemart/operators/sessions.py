"""Listening sessions: runs of plays separated by pauses longer than a gap.

Sessionizing one timeline is a prefix computation, which a plain
``Window.orderBy(ts)`` would run in a single task over every play.  Here the
timeline is cut into buckets as wide as the gap instead:

1. Two plays of one bucket are never more than the gap apart, so only a
   bucket's first play can start a session: when the bucket before is empty
   or its last play is too far back.  One aggregate (least and greatest
   instant per bucket) tells, however many plays a bucket holds.
2. A bucket without a start continues the session of the one before it.  The
   chains are resolved by pointer doubling over one row per non-empty bucket:
   each round is a hash join, a chain of length L needs log2(L) rounds, and
   no step gathers the timeline into one task.
3. Sessions are then a grouped aggregate on their start instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.session import ensure_checkpoint_dir

GAP_MINUTES = 30


def sessionize(plays: DataFrame, ts: str = "played_ts", gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add ``session_start`` to every play.

    A play starts a session when it is the first play or comes more than
    ``gap_minutes`` after the previous play; exactly the gap continues it.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(ts)) / gap_us)
    edges = plays.where(F.col(ts).isNotNull()).groupBy(bucket.alias("_bucket")).agg(
        F.min(F.unix_micros(F.col(ts))).alias("_first"), F.max(F.unix_micros(F.col(ts))).alias("_last"))
    before = edges.select((F.col("_bucket") + 1).alias("_bucket"), F.col("_last").alias("_before"))
    starts = edges.join(before, "_bucket", "left").select(
        "_bucket", F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") > gap_us), F.col("_first")).alias("_bucket_start"))
    latest = latest_start_through(starts).select("_bucket", F.timestamp_micros("_latest").alias("session_start"))
    return plays.withColumn("_bucket", bucket).join(latest, "_bucket", "left").drop("_bucket")


def latest_start_through(bucket_starts: DataFrame) -> DataFrame:
    """For every non-empty bucket, the latest session start in it or before it.

    Input: one row per non-empty bucket with its latest start (NULL when no
    session starts in it).  A bucket without a start always follows a
    non-empty bucket (a session cannot skip a whole gap-wide bucket), so
    following ``bucket - 1`` pointers ends at a bucket with a start.  Each
    round replaces an unresolved pointer by its target's pointer, doubling
    the distance covered; the small per-round tables are checkpointed in the
    shared folder to keep the lineage short.
    """
    spark = bucket_starts.sparkSession
    ensure_checkpoint_dir(spark)
    state = bucket_starts.select(
        "_bucket",
        F.col("_bucket_start").alias("_latest"),
        F.when(F.col("_bucket_start").isNull(), F.col("_bucket") - 1).alias("_next"),
    ).checkpoint()
    while not state.where(F.col("_latest").isNull() & F.col("_next").isNotNull()).isEmpty():
        target = state.select(
            F.col("_bucket").alias("_next"), F.col("_latest").alias("_t_latest"), F.col("_next").alias("_t_next"))
        unresolved = F.col("_latest").isNull()
        state = (
            state.join(target, "_next", "left")
            .select(
                "_bucket",
                F.coalesce("_latest", "_t_latest").alias("_latest"),
                F.when(unresolved & F.col("_t_latest").isNull(), F.col("_t_next")).alias("_next"),
            )
            .checkpoint()
        )
    return state.select("_bucket", "_latest")


def sessions(plays: DataFrame, ts: str = "played_ts", track: str = "track_id",
             gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per session: first and last instant, plays and distinct tracks."""
    return (
        sessionize(plays, ts, gap_minutes).groupBy("session_start")
        .agg(
            F.max(ts).alias("session_end"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(track).alias("tracks"),
        )
    )
