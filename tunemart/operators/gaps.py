"""Filling metrics that a play was loaded without."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARTIST_METRICS = ("artist_followers", "artist_popularity")
ALBUM_METRICS = ("album_popularity", "album_total_tracks", "album_release_date")


def fill_from_last_known(raw: DataFrame, key: str, metrics: Sequence[str]) -> DataFrame:
    """Rows without any of ``metrics`` take all of them from the last load day that knows the entity.

    The row's own day counts too; of a day's values the greatest are taken,
    compared left to right, NULL lowest.  Rows without a known value, id or
    load date stay as they are.  Values are carried forward over one row per
    entity and day, never over the plays of a popular artist.
    """
    known = F.greatest(*[F.col(m).isNotNull() for m in metrics])
    days = raw.where(F.col(key).isNotNull() & F.col("date_appended").isNotNull()).groupBy(key, "date_appended").agg(
        F.max(F.when(known, F.struct(*metrics))).alias("_known"))
    earlier = Window.partitionBy(key).orderBy("date_appended").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.withColumn("_known", F.last("_known", ignorenulls=True).over(earlier))
    filled = {m: F.when(known, F.col(m)).otherwise(F.col(f"_known.{m}")) for m in metrics}
    return raw.join(carried, [key, "date_appended"], "left").select(*[filled[c].alias(c) if c in filled else F.col(c) for c in raw.columns])


def fill_missing_metrics(raw: DataFrame) -> DataFrame:
    """Fill the artist's and the album's metrics of plays loaded without their documents."""
    return fill_from_last_known(fill_from_last_known(raw, "artist_id", ARTIST_METRICS), "album_id", ALBUM_METRICS)
