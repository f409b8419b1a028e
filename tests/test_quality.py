from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import d, raw_rows
from tunemart.operators import quality, scd2
from tunemart.operators.fact import build_fact
from tunemart.sources import read_raw_plays


def test_range_and_sign_checks(spark):
    df = spark.createDataFrame([(-1,), (0,), (100,), (101,), (None,)], "v int")
    assert sorted(r.v for r in quality.check_between(df, "v").collect()) == [-1, 101]
    df2 = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "v int")
    assert [r.v for r in quality.check_non_negative(df2, "v").collect()] == [-1]


def _clean(spark, data_dir):
    raw = read_raw_plays(spark, f"{data_dir}/sf0.001/raw_plays.parquet")
    return raw.where(F.greatest(*[F.col(c).isNull() for c in quality.REQUIRED_PLAY_COLUMNS]) == F.lit(False)) \
        .dropDuplicates(["time_track_key"]).where(
            F.coalesce(F.col("track_popularity").between(0, 100), F.lit(True))
            & F.coalesce(F.col("artist_popularity").between(0, 100), F.lit(True))
            & F.coalesce(F.col("album_popularity").between(0, 100), F.lit(True))
            & F.coalesce(F.col("album_total_tracks") >= 0, F.lit(True)))


def test_every_play_check_passes_clean_and_fails_dirty(spark, data_dir):
    clean = _clean(spark, data_dir).cache()
    report = quality.check_report(clean, "raw_plays", quality.play_table_checks())
    assert report.count() == 11 and quality.all_passed(report)

    # Made-up corruption: one bad row per check.
    base = clean.limit(1).collect()[0].asDict()
    dirty_rows = []
    for c in quality.REQUIRED_PLAY_COLUMNS:
        dirty_rows.append({**base, "time_track_key": f"n-{c}", c: None})
    dirty_rows.append(dict(base))  # repeats the key of the clean row
    for c, v in (("track_popularity", 101), ("artist_popularity", -1), ("album_popularity", 101),
                 ("album_total_tracks", -1)):
        dirty_rows.append({**base, "time_track_key": f"v-{c}", c: v})
    dirty_rows.append({**base, "time_track_key": "ok-zero", "album_total_tracks": 0, "track_popularity": None})
    dirty = clean.unionByName(raw_rows(spark, dirty_rows))
    failures = {(r.column_name, r.check_name): r.failures
                for r in quality.check_report(dirty, "raw_plays", quality.play_table_checks()).collect()}
    assert all(v == 1 for v in failures.values()), failures


def test_mart_checks_catch_corrupted_marts(spark, data_dir):
    clean = _clean(spark, data_dir)
    fact = build_fact(clean)
    dims = [scd2.build_dimension(clean, s) for s in (scd2.TRACKS, scd2.ARTISTS, scd2.ALBUMS)]
    report = quality.mart_check_report(fact, *dims)
    assert report.count() == 18 and quality.all_passed(report)
    bad_fact = fact.withColumn("track_id", F.when(F.col("time_track_key") == F.lit(
        fact.first().time_track_key), F.lit("unknown")).otherwise(F.col("track_id")))
    bad_tracks = dims[0].withColumn("track_length_min", F.lit(-1.0))
    failures = {(r.table_name, r.column_name, r.check_name): r.failures
                for r in quality.mart_check_report(bad_fact, bad_tracks, dims[1], dims[2]).collect()}
    assert failures[("fact_playlog", "track_id", "relationship")] == 1
    assert failures[("dim_tracks", "track_length_min", "non_negative")] == bad_tracks.count()


def test_interval_check_counts_overlaps_without_pairs(spark):
    dim = spark.createDataFrame([
        ("A", d("2024-01-01"), None), ("A", d("2024-01-04"), None),
        ("B", d("2024-01-01"), d("2024-01-03")), ("B", d("2024-01-03"), None),
        ("C", d("2024-01-01"), d("2024-01-09")), ("C", d("2024-01-02"), d("2024-01-03")),
        ("C", d("2024-01-05"), None),
    ], "track_id string, valid_from date, valid_to date")
    got = {tuple(r) for r in quality.interval_violations(dim, "track_id").collect()}
    assert got == {("A", 2, 1), ("C", 1, 2)}


def test_custom_check(spark):
    df = spark.createDataFrame([("1999", "year"), ("1999-13", "month"), ("0000", "year"), ("1999-02-29", "day"), ("1999\n", "year"),
                                ("2000-02-29", "day"), (None, "day"), ("1999", "decade")], "r string, p string")
    bad = quality.check_custom(df, ~quality.release_text_valid(F.col("r"), F.col("p")))
    assert {(r.r, r.p) for r in bad.collect()} == {
        ("1999-13", "month"), ("0000", "year"), ("1999-02-29", "day"), ("1999\n", "year"), (None, "day"), ("1999", "decade")}
    assert {r.r for r in quality.check_custom(df, "length(r) > length(p) + 3").collect()} == {"1999-02-29", "2000-02-29"}


def test_report_counts_rows_values_and_lost_parents(spark):
    # Made-up rows: "b" occurs twice, "c" and "d" have no parent, NULLs pass all but not_null.
    child = spark.createDataFrame([("a", 1), ("b", 2), ("b", -3), ("c", None), ("d", 9), (None, 9), (None, 9)], "id string, v int")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "pid string")
    checks = [quality.Check("id", "not_null"), quality.Check("id", "unique"), quality.Check("id", "relationship", parent, "pid"),
              quality.Check("v", "non_negative"), quality.Check("v", "single_digit_sum", violates="v + length(id) > 9")]
    got = {r.check_name: (r.rows_checked, r.failures, r.passed) for r in quality.counted_check_report(child, "t", checks).collect()}
    assert got == {"not_null": (7, 2, False), "unique": (7, 1, False), "relationship": (7, 2, False),
                   "non_negative": (7, 1, False), "single_digit_sum": (7, 1, False)}
    empty = quality.counted_check_report(child.where("false"), "t", checks).collect()
    assert len(empty) == 5 and all(r.passed and r.rows_checked == r.failures == 0 for r in empty)


def test_gated_refresh_writes_and_checks_marts_on_clean_rows(spark, data_dir):
    import tempfile

    from tunemart.plans.marts import Star, refresh_marts

    clean = _clean(spark, data_dir)
    out = tempfile.mkdtemp(prefix="marts-")
    report = refresh_marts(clean, f"{out}/m")
    assert report.count() == 11 + 11 + 18 and quality.all_passed(report)
    stored = Star.load(spark, f"{out}/m")
    assert stored.fact.count() == clean.count()
    assert stored.as_of().count() == clean.count()


def test_failed_source_gate_writes_nothing(spark, data_dir):
    import os
    import tempfile

    from tunemart.plans.marts import refresh_marts

    raw = read_raw_plays(spark, f"{data_dir}/sf0.001/raw_plays.parquet")
    out = tempfile.mkdtemp(prefix="marts-")
    report = refresh_marts(raw, f"{out}/m")
    assert report.count() == 11 and not quality.all_passed(report)
    assert not os.path.exists(f"{out}/m")
