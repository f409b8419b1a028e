"""Which track ids are editions of one song: single, album version, remaster, live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.session import ensure_checkpoint_dir


def song_title(name: Column) -> Column:
    """A track name without its version note: lower case, cut before the first " - ", " (" or " [". NULL if nothing is left."""
    title = F.rtrim(F.regexp_replace(F.trim(F.lower(name)), r"(?s) (- |\(|\[).*", ""))
    return F.when(title != "", title)


def song_ids(tracks: DataFrame) -> DataFrame:
    """The song of every track: track_id and song_id, the least track_id among its editions.

    ``tracks`` has track_id, artist_id and track_name, in any number of rows.  Tracks
    with an artist and a title in common are editions of one song, and so are the
    editions of these.  Each round a track takes the least song of its titles, then the
    song of that song, so a chain of editions shrinks by more than half per round.
    """
    ensure_checkpoint_dir(tracks.sparkSession)
    known = tracks.where(F.col("track_id").isNotNull())
    titled = known.select("track_id", "artist_id", song_title(F.col("track_name")).alias("title"))
    links = titled.where("artist_id is not null and title is not null").distinct().checkpoint()
    songs = known.select("track_id", F.col("track_id").alias("song_id")).distinct().checkpoint()
    while True:
        by_title = links.join(songs, "track_id").groupBy("artist_id", "title").agg(F.min("song_id").alias("song_id"))
        least = links.join(by_title, ["artist_id", "title"]).groupBy("track_id").agg(F.min("song_id").alias("least"))
        nearer = songs.join(least, "track_id", "left").select("track_id", F.col("song_id").alias("old"), F.coalesce("least", "song_id").alias("song_id"))
        further = songs.select(F.col("track_id").alias("song_id"), F.col("song_id").alias("next"))
        moved = nearer.join(further, "song_id").select("track_id", "old", F.col("next").alias("song_id")).checkpoint()
        songs = moved.select("track_id", "song_id")
        if moved.where("old <> song_id").isEmpty():
            return songs


def song_editions(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Every track of ``raw`` with its song, the song's number of editions, and the plays of both."""
    plays = fact.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count("*").alias("plays"))
    tracks = song_ids(raw).join(plays, "track_id", "left").withColumn("plays", F.coalesce("plays", F.lit(0))).checkpoint()
    songs = tracks.groupBy("song_id").agg(F.count("*").alias("editions"), F.sum("plays").alias("song_plays"))
    return tracks.join(songs, "song_id").select("track_id", "song_id", "editions", "plays", "song_plays")
