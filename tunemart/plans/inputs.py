"""The input tables of a folder, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunemart.session import use_utc
from tunemart.sources import (
    read_album_snapshots,
    read_artist_snapshots,
    read_play_polls,
    read_raw_plays,
    table_path,
)


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for the four play tables of one folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Inputs":
        use_utc(spark)
        return cls(spark, folder)

    @property
    def raw(self) -> DataFrame:
        return read_raw_plays(self.spark, table_path(self.folder, "raw_plays"))

    @property
    def polls(self) -> DataFrame:
        return read_play_polls(self.spark, table_path(self.folder, "play_polls"))

    @property
    def artists(self) -> DataFrame:
        return read_artist_snapshots(self.spark, table_path(self.folder, "artist_snapshots"))

    @property
    def albums(self) -> DataFrame:
        return read_album_snapshots(self.spark, table_path(self.folder, "album_snapshots"))
