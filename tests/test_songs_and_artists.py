"""Editions of songs and closeness of artists against plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.helpers import d, raw_rows
from tunemart.operators.affinity import artist_affinity, credits
from tunemart.operators.editions import song_editions, song_ids
from tunemart.operators.fact import build_fact
from tunemart.plans import reports
from tunemart.schemas import PLAY_POLLS


def test_editions_share_artist_and_title(spark):
    # Made-up tracks: T1 to T3 are linked through names, T4 has another artist, T5 and T6 no title.
    names = [("T3", "A", " Song - 2011 Remaster "), ("T2", "A", "SONG (Live) [x]"), ("T2", "A", "Other"), ("T1", "A", "other [demo]"),
             ("T4", "B", "song"), ("T5", "A", "  "), ("T6", "A", None), ("T7", None, "song"), (None, "A", "song"), ("T8", "A", "(Intro) song")]
    raw = raw_rows(spark, [dict(time_track_key=f"k{i}", track_id=t, artist_id=a, track_name=n, date_appended=d("2024-01-01")) for i, (t, a, n) in enumerate(names)])
    found = {r.track_id: tuple(r)[1:] for r in song_editions(raw, build_fact(raw)).collect()}
    assert found == {"T1": ("T1", 3, 1, 4), "T2": ("T1", 3, 2, 4), "T3": ("T1", 3, 1, 4)} | {t: (t, 1, 1, 1) for t in ("T4", "T5", "T6", "T7", "T8")}
    assert song_editions(raw.limit(0), build_fact(raw.limit(0))).collect() == []


def test_a_long_chain_of_editions_is_one_song(spark):
    rows = [(f"T{i + k:03}", "A", f"title {i}") for i in range(60) for k in (0, 1)]
    assert {r.song_id for r in song_ids(spark.createDataFrame(rows, "track_id string, artist_id string, track_name string")).collect()} == {"T000"}


def test_editions_of_the_loaded_history(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{folder}/raw_plays.parquet").select("track_id", "artist_id", "track_name").distinct().collect()
    song, titles = {r.track_id: r.track_id for r in rows if r.track_id}, {}

    def root(t):
        return t if song[t] == t else root(song[t])

    for r in rows:
        title = (r.track_name or "").lower().strip(" ")
        title = title[: min([title.find(mark) for mark in (" - ", " (", " [") if mark in title], default=len(title))].rstrip(" ")
        if r.track_id and r.artist_id and title:
            low, high = sorted((root(r.track_id), root(titles.setdefault((r.artist_id, title), r.track_id))))
            song[high] = low
    sizes = Counter(map(root, song))
    assert {(r.track_id, r.song_id, r.editions) for r in reports.song_editions(spark, folder).collect()} == {(t, root(t), sizes[root(t)]) for t in song}


def solved(tracks, plays):
    """Affinities by solving the equations directly."""
    artists = sorted({a for _, group in tracks for a in group} | {a for a in plays if a})
    at = {a: i for i, a in enumerate(artists)}
    together = {(t, a, b) for t, group in tracks for a in group for b in group if a != b}
    weights = np.zeros((len(artists), len(artists)))
    for _, a, b in together:
        weights[at[a], at[b]] += 1
    own = np.array([plays.get(a, 0) for a in artists]) / sum(n for a, n in plays.items() if a)
    total = weights.sum(axis=1, keepdims=True)
    passed = np.where(total > 0, weights / np.maximum(total, 1), own)
    return dict(zip(artists, np.linalg.solve(np.eye(len(artists)) - 0.85 * passed.T, 0.15 * own), strict=True))


def test_affinity_solves_its_equation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tracks = [(r.track_id, r.artists) for r in credits(spark.read.schema(PLAY_POLLS).parquet(f"{folder}/play_polls.parquet")).collect()]
    plays = Counter(r.artist_id for r in reports.build_fact(spark.read.parquet(f"{folder}/raw_plays.parquet")).select("artist_id").collect())
    found = {r.artist_id: r for r in reports.artist_affinity(spark, folder).collect()}
    assert {a: r.affinity for a, r in found.items()} == pytest.approx(solved(tracks, plays), rel=1e-3)
    assert {a: r.plays for a, r in found.items()} == {a: plays.get(a, 0) for a in found} and sum(r.affinity for r in found.values()) == pytest.approx(1)


def test_affinity_of_guests_and_of_nobody(spark):
    # Made-up credits: a guest without plays, two strangers that nobody plays, and a played artist without credits.
    credited = spark.createDataFrame([("t1", ["a", "guest"]), ("t2", ["a", "guest"]), ("t3", ["x", "y"]), ("t4", [])], "track_id string, artists array<string>")
    plays = spark.createDataFrame([("a", 3), ("alone", 1), (None, 5)], "artist_id string, plays bigint")
    found = {r.artist_id: r.affinity for r in artist_affinity(credited, plays).collect()}
    assert found == pytest.approx(solved([tuple(r) for r in credited.collect()], {"a": 3, "alone": 1}), rel=1e-3, abs=0)
    assert found["guest"] > found["alone"] and found["x"] == found["y"] == 0
    assert {r.affinity for r in artist_affinity(credited, plays.limit(0)).collect()} == {None}
