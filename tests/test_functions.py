from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunemart.functions import columns
from tunemart.operators.quality import release_text_valid
from tunemart.functions import length_minutes, local_date, play_instant, play_key, release_day

# Played-at text, expected key for track "X" and Pacific date.
KEY_CASES = [
    ("2024-01-02T07:59:59.123Z", "1704182399123X", "2024-01-01"),
    ("2024-01-02T08:00:00.120Z", "170418240012X", "2024-01-02"),
    ("2024-01-02T08:00:00.000Z", "17041824000X", "2024-01-02"),
    ("2024-01-02T08:00:00.005Z", "1704182400005X", "2024-01-02"),
    ("2024-07-01T06:59:59.500Z", "17198171995X", "2024-06-30"),
    ("2024-07-01T07:00:00.000001Z", "1719817200000001X", "2024-07-01"),
    ("2024-01-02T08:00:00Z", "17041824000X", "2024-01-02"),
]


def test_play_key_and_pacific_date(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in KEY_CASES], "t string")
    ts = play_instant(F.col("t"))
    got = df.select("t", play_key(ts, F.lit("X")).alias("k"), local_date(ts).cast("string").alias("d")).collect()
    assert {(r.t, r.k, r.d) for r in got} == set(KEY_CASES)


def test_key_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in KEY_CASES], "t string")
        ts = play_instant(F.col("t"))
        got = {tuple(r) for r in df.select("t", play_key(ts, F.lit("X")), local_date(ts).cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == set(KEY_CASES)


def test_bad_played_at_text_gives_null(spark):
    bad = ["junk", None, "2024-13-01T00:00:00Z", "2024-01-02T08:00:00.12Z", "2024-01-02 08:00:00Z",
           "2024-01-02T08:00:00.123+01:00", "2024-01-02T08:00:00.1234Z"]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert df.select(play_instant(F.col("t")).alias("ts")).where("ts IS NOT NULL").count() == 0


def test_minutes_round_half_away_from_zero(spark):
    cases = [(210000, 3.5), (200000, 3.33), (8700, 0.15), (299, 0.0), (-60000, -1.0), (-8700, -0.15), (None, None)]
    df = spark.createDataFrame(cases, "ms bigint, want double")
    got = df.select("want", length_minutes(F.col("ms")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_release_day(spark):
    cases = [("1999", dt.date(1999, 1, 1)), ("1999-07", dt.date(1999, 7, 1)), ("1999-07-04", dt.date(1999, 7, 4)),
             ("0000", None), ("0000-01-01", None), ("2023-02-30", None), ("1999-13", None), ("99", None),
             (" 1999", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want date")
    got = df.select("want", release_day(F.col("t")).alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_play_key_far_from_today(spark):
    instants = ["9999-12-31T23:59:59.999999Z", "1969-12-31T23:59:58.250Z", "1970-01-01T00:00:00Z"]
    df = spark.createDataFrame([(i,) for i in instants], "played_at string")
    keys = [r[0] for r in df.select(columns.play_key(columns.play_instant(F.col("played_at")), F.lit("X"))).collect()]
    assert keys == ["253402300799999999X", "-225X", "00X"]


def test_release_text_with_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("1999\n", "year"), ("1999-07\n", "month"), ("1999", "year")], "text string, precision string")
    assert [r[0] for r in df.select(release_text_valid(F.col("text"), F.col("precision"))).collect()] == [False, False, True]
