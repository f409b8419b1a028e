from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.helpers import as_set, d, raw_rows
from tunemart.operators import scd2
from tunemart.operators.star import star_as_of, star_current
from tunemart.operators.fact import build_fact


def _history(spark):
    # Made-up plays: track A loaded on 01-01 (twice) and 01-04, track B on 01-02 and 01-03.
    rows = [
        dict(time_track_key="k1", track_id="A", track_popularity=50, date_appended=d("2024-01-01")),
        dict(time_track_key="k2", track_id="A", track_popularity=50, date_appended=d("2024-01-01")),
        dict(time_track_key="k3", track_id="B", track_popularity=10, date_appended=d("2024-01-02")),
        dict(time_track_key="k4", track_id="B", track_popularity=10, date_appended=d("2024-01-03")),
        dict(time_track_key="k5", track_id="A", track_popularity=55, date_appended=d("2024-01-04")),
    ]
    return raw_rows(spark, rows)


EXPECTED_FULL = {
    ("A", 50, d("2024-01-01"), d("2024-01-04")),
    ("A", 55, d("2024-01-04"), None),
    ("B", 10, d("2024-01-02"), d("2024-01-03")),
    ("B", 10, d("2024-01-03"), None),
}


def test_full_build_versions(spark):
    dim = scd2.build_dimension(_history(spark), scd2.TRACKS)
    assert as_set(dim, "track_id", "track_popularity", "valid_from", "valid_to") == EXPECTED_FULL


def test_daily_increments_equal_full_build_and_lookback_leaves_old_open(spark):
    raw = _history(spark)
    spec = scd2.TRACKS
    documented = spark.createDataFrame([], scd2.build_dimension(raw, spec).schema)
    coded = documented
    for day in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]:
        batch = raw.where(F.col("date_appended") == d(day))
        documented = spark.createDataFrame(scd2.scd2_increment(documented, batch, spec).collect(), documented.schema)
        upto = raw.where(F.col("date_appended") <= d(day))
        coded = spark.createDataFrame(scd2.scd2_lookback(coded, upto, spec).collect(), coded.schema)
    assert as_set(documented, "track_id", "track_popularity", "valid_from", "valid_to") == EXPECTED_FULL
    lookback = as_set(coded, "track_id", "track_popularity", "valid_from", "valid_to")
    assert ("A", 50, d("2024-01-01"), None) in lookback
    assert ("A", 55, d("2024-01-04"), None) in lookback


def test_same_day_conflict_keeps_greatest_tuple(spark):
    # Made-up artist seen twice on one day with different follower counts.
    raw = raw_rows(spark, [
        dict(artist_id="R", artist_name="Band", artist_followers=100, date_appended=d("2024-01-01")),
        dict(artist_id="R", artist_name="Band", artist_followers=101, date_appended=d("2024-01-01")),
        dict(artist_id="R", artist_name=None, artist_followers=999, date_appended=d("2024-01-01")),
    ])
    obs = scd2.daily_observations(raw, "artist_id", ["artist_name", "artist_followers"])
    assert obs.count() == 3
    dim = scd2.build_dimension(raw, scd2.ARTISTS)
    assert as_set(dim, "artist_id", "artist_followers") == {("R", 101)}


def test_increment_over_random_batches_equals_full_build(spark, data_dir):
    from tunemart.sources import read_raw_plays

    raw = read_raw_plays(spark, f"{data_dir}/sf0.001/raw_plays.parquet").cache()
    days = [r[0] for r in raw.select("date_appended").where("date_appended IS NOT NULL").distinct().collect()]
    rng = random.Random(11)
    rng.shuffle(days)
    cut = len(days) // 3
    batches = [days[:cut], days[cut:2 * cut], days[2 * cut:]]
    for spec in (scd2.TRACKS, scd2.ARTISTS, scd2.ALBUMS):
        full = scd2.build_dimension(raw, spec)
        dim = spark.createDataFrame([], full.schema)
        for batch_days in batches:
            batch = raw.where(F.col("date_appended").isin(batch_days))
            dim = spark.createDataFrame(scd2.scd2_increment(dim, batch, spec).collect(), full.schema)
        assert as_set(dim) == as_set(full)
        # Replaying the last batch changes nothing.
        again = scd2.scd2_increment(dim, raw.where(F.col("date_appended").isin(batches[-1])), spec)
        assert as_set(again) == as_set(full)
        opens = full.groupBy(spec.key).agg(F.count_if(F.col("valid_to").isNull()).alias("o"))
        assert opens.where("o <> 1").count() == 0


def test_star_joins_keep_fact_rows(spark):
    raw = _history(spark)
    fact = build_fact(raw)
    dims = [scd2.build_dimension(raw, s) for s in (scd2.TRACKS, scd2.ARTISTS, scd2.ALBUMS)]
    as_of = star_as_of(fact, *dims)
    current = star_current(fact, *dims)
    assert as_of.count() == current.count() == 5
    pops = as_set(as_of, "time_track_key", "track_popularity")
    assert ("k1", 50) in pops and ("k5", 55) in pops
    assert as_set(current, "time_track_key", "track_popularity") >= {("k1", 55), ("k3", 10)}
    # A join on the id alone would multiply plays.
    assert fact.join(dims[0], "track_id").count() == 10
