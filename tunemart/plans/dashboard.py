"""The listening dashboard as one published table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunemart.operators import metrics, ranking, scd2
from tunemart.plans.inputs import Inputs
from tunemart.plans.mart_folder import FACT, MartFolder
from tunemart.plans.marts import Star
from tunemart.plans.partitions import PartitionedTable
from tunemart.session import run_folder

DASHBOARD = T.StructType([
    T.StructField("panel", T.StringType()), T.StructField("item", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("value", T.DoubleType()),
])


def panels(star: Star) -> DataFrame:
    """All tiles, series and top-ten lists of a star: panel, item, rank, label and value.

    Single figures have an empty item, series their play day, lists the listed id with
    its rank and current name.
    """
    def figures(name: str, df: DataFrame, value: str, item: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"), (F.lit("") if item is None else item.cast("string")).alias("item"),
            F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("label"), F.col(value).cast("double").alias("value"))

    def top(name: str, spec: scd2.DimensionSpec, label: str) -> DataFrame:
        current = scd2.current_versions(getattr(star, spec.name), spec)
        listed = ranking.with_names(ranking.top_counts(star.fact, spec.key), current, spec.key, label)
        return listed.select(F.lit(name).alias("panel"), F.col(spec.key).alias("item"), "rank", F.col(label).alias("label"), F.col("plays").cast("double").alias("value"))

    day, tracks = F.col("played_at"), star.tracks_as_of()
    return reduce(DataFrame.unionByName, [
        figures("unique_tracks", metrics.unique_count(star.fact, "track_id", "n"), "n"),
        figures("unique_artists", metrics.unique_count(star.fact, "artist_id", "n"), "n"),
        figures("total_listening_time", metrics.total_listening_time(tracks), "total_minutes"),
        figures("popularity_over_time", metrics.popularity_over_time(tracks), "avg_track_popularity", day),
        figures("plays_in_latest_week", metrics.plays_in_latest_week(star.fact), "plays", day),
        top("top_tracks", scd2.TRACKS, "track_name"), top("top_artists", scd2.ARTISTS, "artist_name"), top("top_albums", scd2.ALBUMS, "album_name"),
    ])


def publish(star: Star, path: str) -> DataFrame:
    """Replace the dashboard table at ``path`` with the panels of a star, in one write."""
    return PartitionedTable(star.fact.sparkSession, path, DASHBOARD, "item", by="panel").replace(panels(star))


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts once, then publish the whole dashboard from them."""
    work, built = run_folder(spark, "dashboard"), Star.from_raw(Inputs.open(spark, folder).raw)
    for name, table in MartFolder(spark, f"{work}/marts").tables.items():
        table.replace(built.fact if name == FACT else getattr(built, name))
    return publish(Star.load(spark, f"{work}/marts"), f"{work}/dashboard")
