from __future__ import annotations

from tests.helpers import as_set, d, raw_rows
from tunemart.operators.fact import build_fact, fact_increment
from tunemart.operators.keys import first_load_per_key, unseen_rows


def _loads(spark):
    # Made-up loads: k1, k2 on 01-01; a second load k3 on 01-01; k4, k5 on 01-02.
    first = [dict(time_track_key=k, track_id="A", date_appended=d("2024-01-01")) for k in ("k1", "k2")]
    second = [dict(time_track_key="k3", track_id="B", date_appended=d("2024-01-01"))]
    third = [dict(time_track_key=k, track_id="A", date_appended=d("2024-01-02")) for k in ("k4", "k5")]
    return raw_rows(spark, first), raw_rows(spark, first + second), raw_rows(spark, first + second + third)


def _materialize(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_fact_increments_default_and_strict(spark):
    r1, r2, r3 = _loads(spark)
    default = strict = build_fact(r1)
    for raw in (r2, r3):
        default = _materialize(spark, fact_increment(default, raw))
        strict = _materialize(spark, fact_increment(strict, raw, strict=True))
    assert {r[0] for r in default.collect()} == {"k1", "k2", "k3", "k4", "k5"}
    assert sorted(r[0] for r in strict.collect()) == ["k1", "k2", "k4", "k5"]
    # Replaying the last load appends nothing.
    assert fact_increment(default, r3).count() == 5


def test_empty_target_is_first_build(spark):
    _, _, r3 = _loads(spark)
    empty = spark.createDataFrame([], build_fact(r3).schema)
    assert as_set(fact_increment(empty, r3)) == as_set(build_fact(r3))


def test_fact_keeps_first_load_and_counts_replays_once(spark):
    # Made-up play re-appended a day later with another album id.
    raw = raw_rows(spark, [
        dict(time_track_key="k1", track_id="A", album_id="B2", date_appended=d("2024-01-02")),
        dict(time_track_key="k1", track_id="A", album_id="B1", date_appended=d("2024-01-01")),
        dict(time_track_key="k2", track_id="A", album_id=None, date_appended=d("2024-01-01")),
        dict(time_track_key="k2", track_id="A", album_id="B9", date_appended=d("2024-01-01")),
        dict(time_track_key=None, track_id="A", date_appended=d("2024-01-01")),
        dict(time_track_key="k3", track_id="A", date_appended=None),
    ])
    fact = build_fact(raw)
    assert as_set(fact, "time_track_key", "album_id", "date_appended") == {
        ("k1", "B1", d("2024-01-01")), ("k2", "B9", d("2024-01-01"))}


def test_first_load_puts_null_dates_last(spark):
    raw = raw_rows(spark, [
        dict(time_track_key="k", track_name="z", date_appended=None),
        dict(time_track_key="k", track_name="a", date_appended=d("2024-01-05")),
    ])
    assert as_set(first_load_per_key(raw), "time_track_key", "track_name") == {("k", "a")}
    assert first_load_per_key(raw).columns == raw.columns


def test_overlapping_poll(spark):
    existing = raw_rows(spark, [dict(time_track_key="k1"), dict(time_track_key="k2")])
    batch = raw_rows(spark, [dict(time_track_key=k, date_appended=d("2024-01-03")) for k in ("k2", "k3", "k3")])
    unseen = unseen_rows(batch, existing)
    assert sorted(r.time_track_key for r in unseen.collect()) == ["k3", "k3"]
    assert [r.time_track_key for r in first_load_per_key(unseen).collect()] == ["k3"]
