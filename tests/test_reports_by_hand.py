"""Reports on a handful of made-up plays, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.helpers import as_set, d, raw_rows
from tunemart import schemas
from tunemart.operators import metrics, ranking
from tunemart.operators.scd2 import TRACKS, current_versions
from tunemart.plans.marts import Star
from tunemart.plans.polls import missing_documents


def _play(key, track, artist, album, played, loaded, length=None, popularity=None, followers=None):
    return dict(time_track_key=key, track_id=track, track_name=f"song {track}", artist_id=artist, album_id=album, played_at=d(played),
                date_appended=d(loaded), track_length_ms=length, track_popularity=popularity, artist_followers=followers)


# 2024-03-04 is a Monday.  k3 is loaded twice; only its first load counts.
PLAYS = [
    _play("k1", "T1", "A1", "B1", "2024-02-29", "2024-03-01", 90_000, 40, 100),
    _play("k2", "T1", "A1", "B1", "2024-03-04", "2024-03-05", 90_000, 60, 120),
    _play("k3", "T2", "A1", "B2", "2024-03-04", "2024-03-05", 60_000, 10, 120),
    _play("k3", "T2", "A1", "B2", "2024-03-04", "2024-03-06", 60_000, 99, 150),
    _play("k4", "T3", "A2", "B3", "2024-03-06", "2024-03-06"),
    _play("k5", "T1", "A1", "B1", "2024-03-06", "2024-03-06", 90_000, 60, 150),
]


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_raw(raw_rows(spark, PLAYS))


def test_tiles(star):
    assert metrics.unique_count(star.fact, "track_id", "n").first()[0] == 3
    assert metrics.unique_count(star.fact, "artist_id", "n").first()[0] == 2
    # Three times 1.5 minutes and once 1 minute; k4 has no length.
    plays, minutes, hours = metrics.total_listening_time(star.tracks_as_of()).first()
    assert (plays, minutes) == (4, 5.5) and hours == pytest.approx(5.5 / 60)


def test_series(star):
    assert as_set(metrics.popularity_over_time(star.tracks_as_of())) == {
        (d("2024-02-29"), 1, 40.0), (d("2024-03-04"), 2, 35.0), (d("2024-03-06"), 2, 60.0)}
    assert as_set(metrics.plays_in_latest_week(star.fact)) == {(d("2024-03-04"), 2), (d("2024-03-06"), 2)}
    monthly = metrics.monthly_listening(star.tracks_as_of(), star.fact)
    assert as_set(monthly, "month", "plays", "tracks", "artists", "minutes", "new_tracks") == {
        (d("2024-02-01"), 1, 1, 1, 1.5, 1), (d("2024-03-01"), 4, 3, 2, 4.0, 2)}
    assert as_set(metrics.new_per_day(star.fact)) == {(d("2024-02-29"), 1, 1), (d("2024-03-04"), 1, 0), (d("2024-03-06"), 1, 1)}


def test_follower_growth(star):
    # A2 never has a follower count.
    assert as_set(metrics.follower_growth(star.dim_artists)) == {("A1", d("2024-03-01"), 100, d("2024-03-06"), 150, 3, 50, 50.0)}


def test_lists(spark, star):
    top = ranking.with_names(ranking.top_counts(star.fact, "track_id", 2), current_versions(star.dim_tracks, TRACKS), "track_id", "track_name")
    assert as_set(top, "rank", "track_id", "plays", "track_name") == {(1, "T1", 3, "song T1"), (2, "T2", 1, "song T2")}
    assert as_set(ranking.top_counts(star.fact, "artist_id")) == {(1, "A1", 4), (2, "A2", 1)}
    assert as_set(ranking.top_counts(star.fact, "album_id")) == {(1, "B1", 3), (2, "B2", 1), (3, "B3", 1)}
    played = spark.createDataFrame([("a", 5), ("c", 9), ("b", 9), ("d", 1)], "play_key string, at int")
    assert as_set(ranking.most_recent(played, "at", "play_key", 3)) == {(1, "b", 9), (2, "c", 9), (3, "a", 5)}


def test_genres(spark, star):
    # A1 has a document on two of its three load days, one of them without genres; A2 has none.
    genres = spark.createDataFrame([("A1", d("2024-03-05"), ["folk", "jazz", "folk"]), ("A1", d("2024-03-06"), [])],
                                   "artist_id string, load_date date, genres array<string>")
    assert as_set(metrics.plays_by_genre(star.fact, genres)) == {("folk", 2, 1), ("jazz", 2, 1), (None, 3, 2)}


def test_missing_documents(spark):
    def item(second, artist, album):
        track = {"id": "T1", "album": {"id": album, "artists": [{"id": artist}]}}
        return {"played_at": f"2024-06-02T20:00:{second:02}Z", "track": track}

    day, at = d("2024-06-02"), dt.datetime(2024, 6, 2)
    polls = [(1, at, day, [item(1, "A1", "B1"), item(2, "A2", "B1")]), (2, at, day, [item(2, "A2", "B1"), item(3, "A2", "B2")])]
    tables = {
        "play_polls": spark.createDataFrame(polls, schemas.PLAY_POLLS),
        "artist_snapshots": spark.createDataFrame([("A1", "a", 1, None, [], day, at), ("A2", "a", 1, None, [], d("2024-06-01"), at)], schemas.ARTIST_SNAPSHOTS),
        "album_snapshots": spark.createDataFrame([("B1", "b", 1, 1, "2000", "year", day, at)], schemas.ALBUM_SNAPSHOTS),
        "raw_plays": raw_rows(spark, []),
    }
    folder = tempfile.mkdtemp(prefix="documents-")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    # A2's document is a day old, so both of its plays lack one.
    assert as_set(missing_documents(spark, folder)) == {("artist", "A2", day, 2), ("album", "B2", day, 1)}
