"""Closeness of artists to the listener's taste, passed on through shared credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.session import ensure_checkpoint_dir

# Share of an artist's closeness that comes from the artists it shares credits with.
PASSED_ON = 0.85
# Steps between two looks at the result, and the relative growth per step at which it is close enough.
STEPS = 6
CLOSE = 5e-5


def credits(polls: DataFrame) -> DataFrame:
    """Distinct track_id and the artists that one poll item credits together, as an array."""
    tracks = polls.select(F.explode("items.track").alias("track")).where("track.id is not null")
    both = F.concat(*(F.coalesce(F.col(f"{at}.id"), F.array().cast("array<string>")) for at in ("track.artists", "track.album.artists")))
    return tracks.select(F.col("track.id").alias("track_id"), F.array_sort(F.array_distinct(F.array_compact(both))).alias("artists")).distinct()


def shared_credits(credited: DataFrame) -> DataFrame:
    """Pairs of different artists (a, b) and on how many tracks they are credited together.

    Pairs come from single items, which credit a handful of artists.
    """
    sides = credited.select("track_id", F.explode("artists").alias("a"), "artists").select("track_id", "a", F.explode("artists").alias("b"))
    return sides.where("a <> b").distinct().groupBy("a", "b").agg(F.count("*").alias("weight"))


def artist_affinity(credited: DataFrame, plays: DataFrame) -> DataFrame:
    """How close each artist is to the listener: artist_id, plays and affinity.

    ``plays`` has artist_id and plays.  An artist's affinity is 15% its share of all
    plays, and 85% what artists pass on to those they share credits with, in proportion
    to the number of tracks; one without shared credits passes its own on by the shares
    of plays.  Affinities add up to 1 and are off by less than 0.1%.  Without any play
    they are NULL.

    The sum over all paths of shared credits is built up step by step.  It only grows,
    so the last growth bounds what is missing; artists without shared credits scale all
    affinities alike, which the division by the total settles.
    """
    ensure_checkpoint_dir(plays.sparkSession)
    pairs = shared_credits(credited)
    passed = pairs.groupBy("a").agg(F.sum("weight").alias("all"))
    flows = pairs.join(passed, "a").select("a", "b", (PASSED_ON * F.col("weight") / F.col("all")).alias("share")).checkpoint()
    known = credited.select(F.explode("artists").alias("artist_id")).distinct().join(plays.where("artist_id is not null"), "artist_id", "full")
    total = plays.where("artist_id is not null").agg(F.sum("plays")).first()[0]
    found = known.select("artist_id", F.coalesce("plays", F.lit(0)).alias("plays")).withColumn("own", F.col("plays") / F.lit(total)).withColumn("sum", F.col("own")).checkpoint()
    while total:
        for _ in range(STEPS):
            arriving = flows.join(found.select(F.col("artist_id").alias("a"), "sum"), "a").groupBy("b").agg(F.sum(F.col("sum") * F.col("share")).alias("arriving"))
            found = found.join(arriving.withColumnRenamed("b", "artist_id"), "artist_id", "left").select(
                "artist_id", "plays", "own", F.col("sum").alias("before"), (F.col("own") + F.coalesce("arriving", F.lit(0.0))).alias("sum"))
        found = found.checkpoint()
        if found.where(F.col("sum") - F.col("before") > CLOSE * F.col("sum")).isEmpty():
            break
    everything = found.agg(F.sum("sum")).first()[0]
    return found.select("artist_id", "plays", (F.col("sum") / F.lit(everything)).alias("affinity"))
