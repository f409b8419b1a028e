"""Parquet table readers with declared schemas.

Reading with an explicit schema keeps the column types stable whatever the
files say and lets Spark prune nested fields: a job that needs only
``items.track.id`` reads only that leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart import schemas

STAGING_VIEW = "stg_plays"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_plays(spark: SparkSession, path: str) -> DataFrame:
    """The raw play table: one wide row per loaded play."""
    return spark.read.schema(schemas.RAW_PLAYS).parquet(path)


def read_play_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed recently-played payloads, one row per poll (fields the jobs use)."""
    return spark.read.schema(schemas.PLAY_POLLS_READ).parquet(path)


def read_poll_credits(spark: SparkSession, path: str) -> DataFrame:
    """Landed payloads with the track's own artists too, which other jobs do not read."""
    return spark.read.schema(schemas.PLAY_POLLS).parquet(path)


def read_artist_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Artist documents, one row per fetch."""
    return spark.read.schema(schemas.ARTIST_SNAPSHOTS).parquet(path)


def read_album_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Album documents, one row per fetch."""
    return spark.read.schema(schemas.ALBUM_SNAPSHOTS).parquet(path)


def stage_plays(raw: DataFrame, view: str = STAGING_VIEW) -> DataFrame:
    """Expose the raw table unchanged as the staging view.

    Staging is a pass-through: no filter, rename, cast or deduplication.  The
    view lets SQL users and the staging checks address it by name; Catalyst
    inlines it, so it costs nothing.
    """
    raw.createOrReplaceTempView(view)
    return raw.sparkSession.table(view)
