"""Repairs leave stored tables as full builds would, report their changes, and change nothing when repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import d, raw_rows
from tunemart.operators import scd2
from tunemart.operators.fact import build_fact
from tunemart.plans.inputs import Inputs
from tunemart.plans.mart_folder import FACT, MartFolder
from tunemart.plans.polls import backfill_raw, dedupe_raw
from tunemart.plans.repairs import reload_day, repair_marts, restored_plays
from tunemart.plans.storage import write_table


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _full(raw):
    return {FACT: build_fact(raw)} | {name: scd2.build_dimension(raw, spec) for name, spec in scd2.SPECS.items()}


def _expected(name, before, after):
    return name, before.total(), (before - after).total(), (after - before).total(), after.total()


def test_reloading_a_day_replaces_its_plays_and_the_marts_follow(spark, data_dir, tmp_path):
    inputs, raw_path = Inputs.open(spark, f"{data_dir}/sf0.001"), str(tmp_path / "raw_plays")
    day = inputs.polls.agg(F.min("load_date")).first()[0]
    # A faulty load, made up: half of the day's plays are missing, the others have a wrong album.
    is_day = F.coalesce(F.col("date_appended") == F.lit(day), F.lit(False))
    faulty = inputs.raw.where(~is_day | (F.xxhash64("time_track_key") % 2 == 0)).withColumn("album_id", F.when(is_day, "wrong").otherwise(F.col("album_id")))
    raw = write_table(faulty, raw_path, ["date_appended"])
    before = {"raw_plays": _bag(raw)} | {name: _bag(df) for name, df in _full(raw).items()}
    marts = MartFolder(spark, str(tmp_path / "marts"))
    for name, df in _full(raw).items():
        marts.tables[name].replace(df)

    def run():
        return {tuple(row) for row in reload_day(inputs.polls, inputs.artists, inputs.albums, raw_path, str(tmp_path), day).collect()}

    report = run()
    now = spark.read.schema(raw.schema).parquet(raw_path).select(*raw.columns)
    after = {"raw_plays": _bag(now)} | {name: _bag(df) for name, df in _full(now).items()}
    assert {name: _bag(table.read()) for name, table in marts.tables.items()} == {name: after[name] for name in marts.tables}
    assert report == {_expected(name, before[name], after[name]) for name in after}
    assert _bag(now.where(F.col("date_appended") != F.lit(day))) == _bag(raw.where(F.col("date_appended") != F.lit(day)))
    assert all(removed == added == 0 for _, _, removed, added, _ in run())
    with pytest.raises(ValueError, match="no play"):
        reload_day(inputs.polls.limit(0), inputs.artists, inputs.albums, raw_path, str(tmp_path), day)


def test_repair_of_marts_with_open_versions_and_doubled_plays(spark, tmp_path):
    # Made-up plays; the stored marts hold T1's old version still open, k1 twice and nothing of T3.
    raw = raw_rows(spark, [dict(time_track_key=f"k{i}", track_id=track, artist_id="A", album_id="B", date_appended=d(day))
                           for i, (track, day) in enumerate([("T1", "2024-01-01"), ("T1", "2024-01-05"), ("T2", "2024-01-05"), ("T3", "2024-01-06")])])
    marts, full = MartFolder(spark, str(tmp_path)), _full(raw)
    marts.tables["dim_tracks"].replace(full["dim_tracks"].where("track_id <> 'T3'").withColumn("valid_to", F.lit(None).cast("date")))
    marts.tables[FACT].replace(full[FACT].where("track_id <> 'T3'").union(full[FACT].where("time_track_key = 'k1'")))
    report = {row[0]: tuple(row)[1:] for row in repair_marts(raw, marts).collect()}
    assert report["dim_tracks"] == (3, 1, 2, 4) and report[FACT] == (4, 1, 1, 4) and report["dim_albums"][0] == 0
    assert {name: _bag(table.read()) for name, table in marts.tables.items()} == {name: _bag(df) for name, df in full.items()}
    assert all(row["rows_removed"] == row["rows_added"] == 0 for row in repair_marts(raw, marts).collect())


def test_repair_writes_only_partitions_that_hold_a_wrong_row(spark, tmp_path):
    # Made-up plays; the stored fact has k2 under a wrong date and k3 twice, and an album row that no play supports.
    raw = raw_rows(spark, [dict(time_track_key=key, track_id=track, date_appended=day and d(day)) for key, track, day in [
        ("k1", "T1", "2024-01-01"), ("k2", None, "2024-01-02"), ("k3", "T3", "2024-01-03"), ("k3", "T3", "2024-01-03"), (None, "T4", "2024-01-03"), ("k5", "T5", None)]])
    marts, full = MartFolder(spark, str(tmp_path)), _full(raw)
    for name in ("dim_tracks", FACT):
        marts.tables[name].replace(full[name])
    moved = full[FACT].where("time_track_key = 'k2'").withColumn("date_appended", F.lit(d("2024-01-09")))
    marts.tables[FACT].replace(full[FACT].where("time_track_key <> 'k2'").union(moved).union(full[FACT].where("time_track_key = 'k3'")))
    no_play = raw_rows(spark, [dict(album_id="B", date_appended=d("2024-01-01"))])
    marts.replace_dimension(scd2.ALBUMS, scd2.build_dimension(no_play, scd2.ALBUMS))

    def files():
        return {str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.parquet")}

    before = files()
    assert {tuple(row) for row in repair_marts(raw, marts).collect()} == {
        ("dim_tracks", 3, 0, 0, 3), ("dim_artists", 0, 0, 0, 0), ("dim_albums", 1, 1, 0, 0), (FACT, 4, 2, 1, 3)}
    assert {name: _bag(table.read()) for name, table in marts.tables.items()} == {name: _bag(df) for name, df in full.items()}
    after = files()
    assert {name.split("/")[-2] for name in before - after if FACT in name} == {f"date_appended=2024-01-0{day}" for day in (2, 3, 9)}
    assert all("dim_tracks" not in name for name in before ^ after)
    assert all(row["rows_removed"] == row["rows_added"] == 0 for row in repair_marts(raw, marts).collect()) and files() == after


def test_missing_values_come_from_the_same_row(spark):
    track, other = "a" * 22, "B" * 22
    # Made-up rows.
    rows = [
        dict(time_track_key=f"17041823991{track}", track_url=f"https://x/track/{track}"),
        dict(time_track_key=f"1704182400123{track}", track_id=other, track_url=f"https://x/track/{track}", played_at=None),
        dict(time_track_key=f"1704182400{track}", track_id=track, album_url="https://x/album/short", artist_url=f"https://x/{other}\n"),
        dict(time_track_key=None, track_id=None, track_url=None, played_at=d("2020-01-01")),
    ]
    found = restored_plays(raw_rows(spark, rows))
    assert [(r.track_id, r.artist_id, r.album_id, r.played_at) for r in found.collect()] == [
        (track, None, None, d("2024-01-01")), (other, None, None, None), (track, None, None, None), (None, None, None, d("2020-01-01"))]
    assert restored_plays(found).exceptAll(found).isEmpty()


def test_raw_tables_are_rebuilt_in_place(spark, data_dir, tmp_path):
    inputs, path = Inputs.open(spark, f"{data_dir}/sf0.001"), str(tmp_path / "raw_plays")
    first = _bag(backfill_raw(inputs, path))
    assert _bag(backfill_raw(inputs, path)) == first
    # Made-up rows: another table takes its place, and is repaired twice.
    raw = raw_rows(spark, [dict(time_track_key=k, track_id="T", date_appended=day and d(day)) for k, day in
                           [("k1", "2024-01-02"), ("k1", "2024-01-01"), ("k2", None), (None, "2024-01-01")]])
    repaired = dedupe_raw(raw, path, str(tmp_path / "aside"))
    once = _bag(repaired)
    assert {(row[0], row[-1]) for row in once} == {("k1", d("2024-01-01")), ("k2", None)}
    assert _bag(dedupe_raw(repaired, path, str(tmp_path / "aside"))) == once
    dedupe_raw(raw, path, str(tmp_path / "aside"))
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 1
