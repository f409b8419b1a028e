"""The play fact: one row per play key with its three ids and two dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.keys import first_load_per_key
from tunemart.schemas import FACT_COLUMNS


def build_fact(raw: DataFrame) -> DataFrame:
    """One row per key among rows with a key and a load date.

    The earliest load wins; on the same date the greatest (track, artist,
    album, played_at) tuple, NULL lowest.  Re-appended plays count once.
    """
    rows = raw.where(F.col("date_appended").isNotNull()).select(*FACT_COLUMNS)
    return first_load_per_key(rows, order=["track_id", "artist_id", "album_id", "played_at"])


def fact_changes(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Plays of ``raw`` that the fact lacks, or holds from a load that ``build_fact`` would not choose.

    ``stored`` needs to hold only the fact's rows with keys of ``raw``.  The column
    ``replaced_date`` is the load date of the stored row that a play replaces.
    """
    rest = ["track_id", "artist_id", "album_id", "played_at"]
    old = stored.select("time_track_key", F.col("date_appended").alias("replaced_date"), F.struct(*rest).alias("replaced"))
    earlier = F.col("date_appended") < F.col("replaced_date")
    greater = (F.col("date_appended") == F.col("replaced_date")) & (F.struct(*rest) > F.col("replaced"))
    wins = F.col("replaced_date").isNull() | earlier | greater
    return build_fact(raw).join(old, "time_track_key", "left").where(wins).select(*FACT_COLUMNS, "replaced_date")


def high_water(df: DataFrame, col: str = "date_appended"):
    """Newest non-null value of ``col``; a single scalar reaches the driver."""
    return df.agg(F.max(col)).first()[0]


def fact_new_rows(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Plays to append to the fact: loaded on or after its newest load date
    and not already in it, one row per key.

    Using ``>=`` picks up a second load on the newest day; the anti-join on
    the key keeps replays from doubling plays.  An empty target is a first
    build.
    """
    newest = high_water(target)
    source = raw.where(F.col("time_track_key").isNotNull() & F.col("date_appended").isNotNull())
    if newest is not None:
        source = source.where(F.col("date_appended") >= F.lit(newest))
        source = source.join(target.select("time_track_key"), "time_track_key", "left_anti")
    return build_fact(source)


def fact_new_rows_strict(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows strictly newer than the fact's newest load date, as they are.

    No key check and no deduplication: a play re-appended after the cutoff or
    an exactly repeated raw row is appended twice, and a second load on the
    newest day never arrives.
    """
    newest = high_water(target)
    source = raw.where(F.col("time_track_key").isNotNull() & F.col("date_appended").isNotNull())
    if newest is not None:
        source = source.where(F.col("date_appended") > F.lit(newest))
    return source.select(*FACT_COLUMNS)


def fact_increment(target: DataFrame, raw: DataFrame, strict: bool = False) -> DataFrame:
    """The whole fact after appending the increment."""
    new = fact_new_rows_strict(target, raw) if strict else fact_new_rows(target, raw)
    return target.select(*FACT_COLUMNS).unionByName(new)
