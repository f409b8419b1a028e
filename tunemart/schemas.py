"""Explicit schemas of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

_URLS = T.MapType(T.StringType(), T.StringType())

ARTIST_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _URLS),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("external_urls", _URLS),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
])

TRACK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("external_urls", _URLS),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("album", ALBUM),
])

PLAY_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", TRACK),
])

PLAY_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("items", T.ArrayType(PLAY_ITEM)),
])

# What the jobs read of a poll.  A play is credited to the album's first
# artist, so the track's own artist list is never decoded; nested pruning
# cannot remove it on its own because items are exploded whole.
PLAY_ITEM_READ = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", T.StructType([f for f in TRACK.fields if f.name != "artists"])),
])
PLAY_POLLS_READ = T.StructType([
    *PLAY_POLLS.fields[:3],
    T.StructField("items", T.ArrayType(PLAY_ITEM_READ)),
])

ARTIST_SNAPSHOTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("total", T.LongType()),
    ])),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ALBUM_SNAPSHOTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("total_tracks", T.IntegerType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("release_date_precision", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The wide play row: one row per play, as the raw table stores it.
RAW_PLAYS = T.StructType([
    T.StructField("time_track_key", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("track_url", T.StringType()),
    T.StructField("track_length_ms", T.LongType()),
    T.StructField("track_popularity", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_url", T.StringType()),
    T.StructField("artist_followers", T.LongType()),
    T.StructField("artist_popularity", T.IntegerType()),
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_url", T.StringType()),
    T.StructField("album_popularity", T.IntegerType()),
    T.StructField("album_total_tracks", T.IntegerType()),
    T.StructField("album_release_date", T.StringType()),
    T.StructField("played_at", T.DateType()),
    T.StructField("date_appended", T.DateType()),
])
WIDE_COLUMNS = tuple(f.name for f in RAW_PLAYS.fields)

FACT_COLUMNS = ("time_track_key", "track_id", "artist_id", "album_id", "played_at", "date_appended")

DIM_TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("track_url", T.StringType()),
    T.StructField("track_length_min", T.DoubleType()),
    T.StructField("track_popularity", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

DIM_ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_url", T.StringType()),
    T.StructField("artist_followers", T.LongType()),
    T.StructField("artist_popularity", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

DIM_ALBUMS = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_url", T.StringType()),
    T.StructField("album_popularity", T.IntegerType()),
    T.StructField("album_total_tracks", T.IntegerType()),
    T.StructField("album_release_date", T.DateType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

FACT_PLAYLOG = T.StructType([f for f in RAW_PLAYS.fields if f.name in FACT_COLUMNS])

CHECK_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
