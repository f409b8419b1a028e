"""Song transitions and filled metrics, on made-up plays with hand-worked results."""

from __future__ import annotations

from tests.helpers import as_set, d, raw_rows
from tunemart.operators.gaps import fill_missing_metrics
from tunemart.operators.transitions import track_transitions


def test_transitions_end_after_half_an_hour(spark):
    # 1710000000 starts a half hour; the keys are second, fraction, track.
    keys = [("17100000000", "A"), ("17100000005", "B"), ("171000000050", "B"), ("17100018005", "A"), ("171000360050001", "B"),
            ("171000360050001", "B"), ("17100036010", "B"), ("171x", "C"), ("17100036010", None)]
    rows = [dict(time_track_key=f"{digits}{track}", track_id=track) for digits, track in keys]
    got = as_set(track_transitions(raw_rows(spark, rows)))
    # From B at .5 to A exactly 30 minutes pass; from that A to the next B a fraction more.
    assert got == {("A", "B", 1, 1.0), ("B", "A", 1, 0.5), ("B", "B", 1, 0.5)}


def test_metrics_come_from_the_last_day_that_knows_them(spark):
    def play(key, day, followers=None, popularity=None, artist="A"):
        return dict(time_track_key=key, artist_id=artist, artist_followers=followers, artist_popularity=popularity, date_appended=day and d(day))

    rows = [play("1", "2024-03-01"), play("2", "2024-03-02", 5, None), play("3", "2024-03-02", 4, 9), play("4", "2024-03-02"),
            play("5", "2024-03-04"), play("6", None), play("7", "2024-03-04", artist=None), play("8", "2024-03-04", artist="a"), play("5", "2024-03-04")]
    filled = fill_missing_metrics(raw_rows(spark, rows))
    assert filled.count() == len(rows)
    assert as_set(filled, "time_track_key", "artist_followers", "artist_popularity") == {
        ("1", None, None), ("2", 5, None), ("3", 4, 9), ("4", 5, None), ("5", 5, None), ("6", None, None), ("7", None, None), ("8", None, None)}
    assert as_set(fill_missing_metrics(filled)) == as_set(filled)
