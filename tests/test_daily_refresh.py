"""The daily transform run on marts that it extends day by day."""

from __future__ import annotations

import tempfile

from tests.helpers import as_set, d, raw_rows
from tunemart.operators.fact import build_fact
from tunemart.operators.scd2 import SPECS, build_dimension
from tunemart.plans.mart_folder import MartFolder
from tunemart.plans.marts import Star, refresh_day, refresh_marts, repair_raw


def _play(key, day, popularity=50, followers=10, track="T1"):
    return dict(time_track_key=key, track_id=track, track_popularity=popularity, artist_id="A1", artist_followers=followers,
                album_id="B1", played_at=d(day), date_appended=d(day))


def _assert_equal_full_build(star, raw):
    assert as_set(star.fact) == as_set(build_fact(raw))
    for name, spec in SPECS.items():
        stored = getattr(star, name)
        assert stored.count() == len(as_set(stored)) and as_set(stored) == as_set(build_dimension(raw, spec))


def test_marts_grow_with_the_raw_table_and_survive_a_failed_gate(spark):
    # Made-up plays: two days, then a late one for the first day, then a day with a popularity out of range.
    folder = tempfile.mkdtemp(prefix="refresh-")
    first = [_play("k1", "2024-03-01"), _play("k2", "2024-03-02", followers=12)]
    second = [*first, _play("k3", "2024-03-01", popularity=70), _play("k4", "2024-03-03", track="T2")]
    for rows in (first, second, second):
        report = refresh_marts(raw_rows(spark, rows), folder)
        assert report.count() == 40 and report.where("not passed").isEmpty()
        _assert_equal_full_build(Star.load(spark, folder), raw_rows(spark, rows))
    tracks = as_set(Star.load(spark, folder).dim_tracks, "track_id", "track_popularity", "valid_from", "valid_to")
    assert tracks == {("T1", 70, d("2024-03-01"), d("2024-03-02")), ("T1", 50, d("2024-03-02"), None), ("T2", 50, d("2024-03-03"), None)}

    bad = refresh_marts(raw_rows(spark, [*second, _play("k5", "2024-03-04", popularity=101)]), folder)
    assert as_set(bad.where("not passed"), "table_name", "column_name", "failures") == {("raw_plays", "track_popularity", 1)}
    _assert_equal_full_build(Star.load(spark, folder), raw_rows(spark, second))


def test_repair_keeps_the_first_sound_load(spark):
    # Made-up plays: the first load of k1 is out of range, k2 has no album.
    rows = [_play("k1", "2024-03-01", popularity=-1), _play("k1", "2024-03-02"), _play("k1", "2024-03-03"),
            _play("k2", "2024-03-01") | {"album_id": None}]
    folder = tempfile.mkdtemp(prefix="repair-")
    assert as_set(repair_raw(raw_rows(spark, rows), folder), "time_track_key", "date_appended") == {("k1", d("2024-03-02"))}
    assert spark.read.parquet(f"{folder}/unsound_plays").count() == 2


def test_a_day_extends_the_marts_or_leaves_them(spark, tmp_path):
    # Made-up plays: a sound day, then one that loads k1 again.
    marts, first = MartFolder(spark, str(tmp_path)), [_play("k1", "2024-03-01")]
    second = [*first, _play("k2", "2024-03-02", track="T2")]
    refresh_marts(raw_rows(spark, first), marts.folder)
    report, sizes = refresh_day(raw_rows(spark, second), marts, d("2024-03-02"))
    assert len(report) == 40 and all(row["passed"] for row in report)
    assert sizes == {"fact_playlog": 2, "dim_tracks": 2, "dim_artists": 2, "dim_albums": 2}
    _assert_equal_full_build(Star.load(spark, marts.folder), raw_rows(spark, second))
    report, _ = refresh_day(raw_rows(spark, [*second, _play("k1", "2024-03-03")]), marts, d("2024-03-03"))
    assert [(row["column_name"], row["failures"]) for row in report if not row["passed"]] == [("time_track_key", 1)] and len(report) == 11
    _assert_equal_full_build(Star.load(spark, marts.folder), raw_rows(spark, second))
