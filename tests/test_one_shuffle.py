"""Loads and repairs move each wide row between tasks once, and write it no more often than needed."""

from __future__ import annotations

from pathlib import Path

from tests.helpers import as_set, d, raw_rows
from tunemart.operators.keys import by_key_range, first_load_per_key, unseen_first_loads
from tunemart.plans.mart_folder import MartFolder
from tunemart.plans.marts import gated_refresh, repair_raw
from tunemart.plans.polls import raw_table
from tunemart.session import shared_root

# Made-up loads: k1 comes again a day later, k2 lies in the stored table already.
LOADS = [("k1", "B-late", "2024-01-05"), ("k1", "B-first", "2024-01-04"), ("k2", "B", "2024-01-04"), ("k3", "B", "2024-01-06"), (None, "B", "2024-01-04")]


def _loads(spark):
    return raw_rows(spark, [dict(time_track_key=key, album_id=album, date_appended=d(day)) for key, album, day in LOADS])


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _folders(spark, kind):
    return {p.name for p in Path(shared_root(spark).removeprefix("file:")).glob(f"{kind}-*")}


def test_first_loads_and_unseen_plays_take_one_shuffle(spark):
    batch = _loads(spark)
    firsts = first_load_per_key(by_key_range(batch))
    assert as_set(firsts, "time_track_key", "album_id") == {("k1", "B-first"), ("k2", "B"), ("k3", "B")}
    stored = raw_rows(spark, [dict(time_track_key="k2", date_appended=d("2024-01-07")), dict(time_track_key=None)])
    new = unseen_first_loads(batch, stored, [("k1", "k3")])
    assert as_set(new, "time_track_key", "album_id", "date_appended") == {("k1", "B-first", d("2024-01-04")), ("k3", "B", d("2024-01-06"))}
    assert new.columns == batch.columns and _shuffles(firsts) == _shuffles(new) == 1


def test_a_new_table_is_written_once(spark, tmp_path):
    before = _folders(spark, "staged")
    table = raw_table(spark, str(tmp_path / "raw"))
    stored = table.replace(first_load_per_key(by_key_range(_loads(spark))), grouped=True)
    assert stored.count() == 3 and _folders(spark, "staged") == before


def test_first_marts_need_no_copy_of_the_plays(spark, tmp_path):
    plays = [dict(time_track_key=f"k{i}", track_id="T", artist_id="A", album_id="B", played_at=d("2024-01-01"), date_appended=d(f"2024-01-0{i % 3 + 1}")) for i in range(9)]
    raw, before = repair_raw(raw_rows(spark, plays + plays), str(tmp_path)), _folders(spark, "new-plays")
    for _ in range(2):
        report = gated_refresh(raw, str(tmp_path / "marts"))
        assert len(report) == 40 and all(row["passed"] for row in report)
        assert MartFolder(spark, str(tmp_path / "marts")).fact().count() == 9
        assert before is None or _folders(spark, "new-plays") == before
        before = None
