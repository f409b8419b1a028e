"""Stored marts: a change rewrites only the load dates and parts that it touches."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_set, d, raw_rows
from tunemart import schemas
from tunemart.operators import scd2
from tunemart.operators.fact import build_fact
from tunemart.plans.mart_folder import FACT, MartFolder
from tunemart.plans.partitions import PartitionedTable
from tunemart.plans.repairs import versions_changed
from tunemart.session import shared_root
from tunemart.sources import read_raw_plays


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(folder, name):
    """Data files of a mart by partition."""
    return {p.parent.name: {q.name for q in p.parent.glob("*.parquet")} for p in (Path(folder) / name).rglob("*.parquet")}


@pytest.fixture
def marts(spark, tmp_path):
    return MartFolder(spark, str(tmp_path / "marts"))


def test_out_of_order_loads_keep_the_earliest(spark, marts):
    # Made-up batches: k1's re-append (01-05) arrives before its first load (01-04).
    late_copy = raw_rows(spark, [
        dict(time_track_key="k1", track_id="T", album_id="B-late", date_appended=d("2024-01-05")),
        dict(time_track_key="k2", track_id="T", album_id="B", date_appended=d("2024-01-06")),
    ])
    first_load = raw_rows(spark, [
        dict(time_track_key="k1", track_id="T", album_id="B-first", date_appended=d("2024-01-04")),
        dict(time_track_key="k3", track_id="T", album_id="B", date_appended=d("2024-01-04")),
        dict(time_track_key=None, track_id="T", album_id="B", date_appended=d("2024-01-04")),
    ])
    marts.refresh(late_copy)
    other_day = _files(marts.folder, FACT)["date_appended=2024-01-06"]
    for batch in (first_load, late_copy, first_load):
        marts.refresh(batch)
        assert as_set(marts.fact(), "time_track_key", "album_id", "date_appended") == {
            ("k1", "B-first", d("2024-01-04")), ("k2", "B", d("2024-01-06")), ("k3", "B", d("2024-01-04"))}
        assert _rows(marts.dimension("dim_tracks")) == _rows(scd2.build_dimension(late_copy.union(first_load), scd2.TRACKS))
    assert _files(marts.folder, FACT)["date_appended=2024-01-06"] == other_day


def test_batches_in_any_order_equal_a_full_build(spark, data_dir, marts):
    raw = read_raw_plays(spark, f"{data_dir}/sf0.001/raw_plays.parquet").cache()
    for k in (1, 0, 2):
        marts.refresh(raw.where(F.pmod(F.dayofmonth("date_appended"), F.lit(3)) == k))
    assert _rows(marts.fact()) == _rows(build_fact(raw))
    for name, spec in scd2.SPECS.items():
        assert _rows(marts.dimension(name)) == _rows(scd2.build_dimension(raw, spec))


def test_a_late_batch_rewrites_only_parts_that_hold_its_ids(spark, marts):
    # Made-up plays of thirty tracks, then a late one of T7.
    days = [d("2024-01-02"), d("2024-01-05")]
    raw = raw_rows(spark, [dict(time_track_key=f"k{i}{day}", track_id=f"T{i}", date_appended=day) for i in range(30) for day in days])
    marts.refresh(raw)
    before = _files(marts.folder, "dim_tracks")
    late = raw_rows(spark, [dict(time_track_key="late", track_id="T7", date_appended=d("2024-01-03"))])
    marts.refresh_dimension(scd2.TRACKS, late)
    after = _files(marts.folder, "dim_tracks")
    assert len(before) > 4 and len([part for part in before if after[part] != before[part]]) == 1
    assert _rows(marts.dimension("dim_tracks")) == _rows(scd2.build_dimension(raw.union(late), scd2.TRACKS))


def test_a_run_stopped_between_marts_is_completed_by_the_next(spark, marts):
    raw = raw_rows(spark, [dict(time_track_key="k1", track_id="T", artist_id="A", album_id="B", date_appended=d("2024-01-02"))])
    changes = marts.stage(raw)
    assert marts.fact().isEmpty() and marts.dimension("dim_tracks").isEmpty()
    marts.publish({"dim_tracks": changes["dim_tracks"]})
    marts.refresh(raw)
    assert marts.fact().count() == marts.dimension("dim_tracks").count() == marts.dimension("dim_albums").count() == 1


def test_partitions_that_lose_all_rows_end_up_empty(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "fact"), schemas.FACT_PLAYLOG, "time_track_key", by="date_appended")
    plays = build_fact(raw_rows(spark, [dict(time_track_key=f"k{i}", track_id="T", date_appended=d(f"2024-01-0{i}")) for i in (1, 2, 3)]))
    assert table.read().isEmpty()
    table.replace(plays)
    table.publish(table.stage(plays.limit(0), [d("2024-01-02")]))
    assert as_set(table.read(), "time_track_key") == {("k1",), ("k3",)}
    table.replace(plays.where("time_track_key = 'k2'"))
    assert as_set(table.read(), "time_track_key") == {("k2",)}


def test_first_marts_are_written_once(spark, marts):
    def staged():
        return {p.name for p in Path(shared_root(spark).removeprefix("file:")).glob("staged-*")}

    before = staged()
    raw = raw_rows(spark, [dict(time_track_key=f"k{i}", track_id=f"T{i % 3}", date_appended=d(f"2024-01-0{i % 2 + 1}")) for i in range(9)])
    marts.refresh(raw)
    assert _rows(marts.fact()) == _rows(build_fact(raw)) and staged() == before


def test_a_day_is_compared_by_versions_that_begin_or_end_on_it(spark, marts):
    # Made-up plays: on the second of three days, T1 is lost, T2 comes and T3 gets another popularity.
    def plays(*rows):
        return raw_rows(spark, [dict(time_track_key=f"{t}{day}", track_id=t, track_popularity=p, date_appended=d(f"2024-01-0{day}")) for t, day, p in rows])

    others = [(t, day, 5) for t in ("T1", "T2", "T3", "T4") for day in (1, 3)]
    table, day = marts.tables["dim_tracks"], d("2024-01-02")
    marts.replace_dimension(scd2.TRACKS, scd2.build_dimension(plays(*others, ("T1", 2, 5), ("T3", 2, 5), ("T4", 2, 5)), scd2.TRACKS))
    change = table.stage(scd2.build_dimension(plays(*others, ("T2", 2, 5), ("T3", 2, 6), ("T4", 2, 5)), scd2.TRACKS), list(range(8)))
    assert versions_changed(table, change, day) == table.difference(change) == (4, 4)


def test_a_refresh_looks_up_the_parts_of_all_dimensions_in_one_pass(spark, marts):
    # Made-up plays, some without an id or a load date; T1 comes again.
    plays = [("T1", "A1", "2024-01-02"), ("T2", None, "2024-01-02"), (None, "A2", "2024-01-03"), ("T3", "A3", None), ("T1", "A1", "2024-01-05")]
    raw = raw_rows(spark, [dict(time_track_key=f"k{i}", track_id=track, artist_id=artist, album_id="B", date_appended=day and d(day))
                           for i, (track, artist, day) in enumerate(plays)])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    marts.refresh(spark.createDataFrame(raw.rdd.map(counted), raw.schema))
    # One pass for the parts, one for each dimension, and two for the fact, whose key ranges are sampled first.
    assert read.value == 6 * len(plays)
    assert _rows(marts.fact()) == _rows(build_fact(raw))
    for name, spec in scd2.SPECS.items():
        assert _rows(marts.dimension(name)) == _rows(scd2.build_dimension(raw, spec))
