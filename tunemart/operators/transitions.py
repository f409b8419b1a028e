"""Which song follows which in one sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def keyed_instants(raw: DataFrame) -> DataFrame:
    """Distinct plays as (second, micros, track_id), read from the play key.

    A key is ten digits of epoch seconds, one to six fraction digits and the
    row's own track id.  Rows with another key or without an id are left out.
    """
    key, track = F.col("time_track_key"), F.col("track_id")
    digits = F.substring(key, F.lit(1), F.length(key) - F.length(track))
    plays = raw.where(key.endswith(track)).select(digits.alias("digits"), "track_id").where(F.col("digits").rlike(r"^[0-9]{11,16}\z"))
    return plays.select(
        F.substring("digits", 1, 10).cast("bigint").alias("second"),
        F.rpad(F.substring("digits", 11, 6), 6, "0").cast("int").alias("micros"), "track_id").distinct()


def track_transitions(raw: DataFrame) -> DataFrame:
    """Ordered pairs of tracks played at most 30 minutes apart, with nothing between.

    ``share`` is the pair's part of all transitions from its first track.  No
    task sorts the whole history: plays are first linked within their second,
    then each second with the next one that has plays.  That one lies in the same
    half hour or in the following one, so a window holds two half hours of seconds.
    """
    plays = keyed_instants(raw)
    play = F.struct("micros", "track_id")
    within = plays.select(
        F.col("track_id").alias("from_track_id"),
        F.lead("track_id").over(Window.partitionBy("second").orderBy("micros", "track_id")).alias("to_track_id"))
    seconds = plays.groupBy("second").agg(F.min(play).alias("first"), F.max(play).alias("last"))
    half_hour = F.floor(F.col("second") / PAUSE_SECONDS)
    following = F.lead(F.struct("second", "first")).over(Window.partitionBy("half_hour").orderBy("second"))
    linked = (
        seconds.withColumn("half_hour", F.explode(F.array(half_hour, half_hour - 1)))
        .withColumn("next", following).where(F.col("half_hour") == half_hour)
    )
    pause = (F.col("next.second") - F.col("second")) * 1_000_000 + F.col("next.first.micros") - F.col("last.micros")
    between = linked.where(pause <= PAUSE_SECONDS * 1_000_000).select(
        F.col("last.track_id").alias("from_track_id"), F.col("next.first.track_id").alias("to_track_id"))
    pairs = within.where("to_track_id is not null").unionByName(between).groupBy("from_track_id", "to_track_id").agg(
        F.count("*").alias("transitions"))
    totals = pairs.groupBy("from_track_id").agg(F.sum("transitions").alias("total"))
    return pairs.join(totals, "from_track_id").select(
        "from_track_id", "to_track_id", "transitions", (F.col("transitions") / F.col("total")).alias("share"))
