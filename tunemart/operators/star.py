"""Joins of the play fact to its dimensions.

The fact is by far the largest table and its ids are skewed (a hit song can
hold a large share of all plays).  Both joins therefore keep the fact on the
streamed side and leave the strategy to adaptive execution: a dimension is
broadcast only when its measured size is under the threshold, otherwise both
sides are shuffled on the id and skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.scd2 import ALBUMS, ARTISTS, TRACKS, DimensionSpec, current_versions

AS_OF_COLUMNS = (
    "time_track_key", "played_at", "date_appended", "track_id", "track_name", "track_length_min",
    "track_popularity", "artist_id", "artist_name", "artist_followers", "artist_popularity",
    "album_id", "album_name", "album_popularity",
)


def attach_current(fact: DataFrame, dim: DataFrame, spec: DimensionSpec, attributes) -> DataFrame:
    """Left-join each play to the open version of its entity."""
    current = current_versions(dim, spec).select(spec.key, *attributes)
    return fact.join(current, spec.key, "left")


def version_for_load_day(fact: DataFrame, dim: DataFrame, spec: DimensionSpec, attributes) -> DataFrame:
    """The version valid on each distinct (id, load date) of the fact.

    The range condition is evaluated on distinct (id, day) pairs, whose number
    is bounded by the dimension's size, not on every play; a hit song's plays
    collapse to one pair per day before the join.
    """
    pairs = (
        fact.where(F.col(spec.key).isNotNull() & F.col("date_appended").isNotNull())
        .select(spec.key, "date_appended").distinct()
    )
    versions = dim.select(
        F.col(spec.key).alias("_vid"), "valid_from", "valid_to", *attributes,
    )
    cond = (
        (pairs[spec.key] == versions["_vid"])
        & (versions["valid_from"] <= pairs["date_appended"])
        & (versions["valid_to"].isNull() | (pairs["date_appended"] < versions["valid_to"]))
    )
    return pairs.join(versions, cond, "inner").select(spec.key, "date_appended", *attributes)


def attach_as_of(fact: DataFrame, dim: DataFrame, spec: DimensionSpec, attributes) -> DataFrame:
    """Left-join each play to the version valid on its load date.

    The load date is used rather than ``played_at``, which can precede an
    entity's first version.  With non-overlapping versions (any full build or
    documented increment) the row count equals the fact's.
    """
    return fact.join(version_for_load_day(fact, dim, spec, attributes), [spec.key, "date_appended"], "left")


def attach_load_day(fact: DataFrame, dim: DataFrame, spec: DimensionSpec, attributes) -> DataFrame:
    """Left-join each play to the version that begins on its load date.

    Within marts built from the same raw rows every load day of an entity has
    its own version, so the version valid on a play's load date begins on it
    and the match is plain equality.
    """
    versions = dim.select(spec.key, F.col("valid_from").alias("date_appended"), *attributes)
    return fact.join(versions, [spec.key, "date_appended"], "left")


def star_current(fact: DataFrame, dim_tracks: DataFrame, dim_artists: DataFrame, dim_albums: DataFrame) -> DataFrame:
    """Every play with today's names and popularity of its track, artist and album."""
    out = attach_current(fact, dim_tracks, TRACKS, ("track_name", "track_popularity"))
    out = attach_current(out, dim_artists, ARTISTS, ("artist_name", "artist_followers", "artist_popularity"))
    out = attach_current(out, dim_albums, ALBUMS, ("album_name", "album_popularity"))
    return out.select(
        "time_track_key", "played_at", "date_appended", "track_id", "track_name", "track_popularity",
        "artist_id", "artist_name", "artist_followers", "artist_popularity",
        "album_id", "album_name", "album_popularity",
    )


def star_on_load_day(fact: DataFrame, dim_tracks: DataFrame, dim_artists: DataFrame, dim_albums: DataFrame) -> DataFrame:
    """``star_as_of`` for marts built from the same raw rows."""
    out = attach_load_day(fact, dim_tracks, TRACKS, ("track_name", "track_length_min", "track_popularity"))
    out = attach_load_day(out, dim_artists, ARTISTS, ("artist_name", "artist_followers", "artist_popularity"))
    return attach_load_day(out, dim_albums, ALBUMS, ("album_name", "album_popularity")).select(*AS_OF_COLUMNS)


def star_as_of(fact: DataFrame, dim_tracks: DataFrame, dim_artists: DataFrame, dim_albums: DataFrame) -> DataFrame:
    """Every play with the versions valid on its load date.

    The three version lookups all start from the fact's own (id, day) pairs,
    so the fact is aggregated once per id column and each lookup is joined
    back on (id, load date).
    """
    tracks = version_for_load_day(fact, dim_tracks, TRACKS, ("track_name", "track_length_min", "track_popularity"))
    artists = version_for_load_day(fact, dim_artists, ARTISTS, ("artist_name", "artist_followers", "artist_popularity"))
    albums = version_for_load_day(fact, dim_albums, ALBUMS, ("album_name", "album_popularity"))
    out = (
        fact.join(tracks, ["track_id", "date_appended"], "left")
        .join(artists, ["artist_id", "date_appended"], "left")
        .join(albums, ["album_id", "date_appended"], "left")
    )
    return out.select(*AS_OF_COLUMNS)
