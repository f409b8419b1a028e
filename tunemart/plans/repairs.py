"""Repairs of stored tables: one load day again, and marts that hold wrong rows.

Both report what they change: rows before and after, rows removed and rows added,
where equal rows count as often as they occur.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.operators import scd2
from tunemart.operators.fact import build_fact
from tunemart.operators.keys import by_key_range, in_intervals, key_intervals
from tunemart.plans.ingest import stage_polls
from tunemart.plans.inputs import Inputs
from tunemart.plans.mart_folder import FACT, MartFolder
from tunemart.plans.marts import Star
from tunemart.plans.partitions import Change, PartitionedTable
from tunemart.plans.polls import raw_table
from tunemart.plans.storage import write_table
from tunemart.session import PACIFIC, run_folder
from tunemart.sources import read_raw_plays

CHANGES = "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"


def versions_changed(table: PartitionedTable, change: Change, day: date) -> tuple[int, int]:
    """``difference`` of a dimension to which only one load day's versions came or were lost.

    Versions of other days can differ in their end alone, which moves from that day or
    to it: a row removed and a row added.  So only versions that begin or end on the day are compared.
    """
    removed, added = table.difference(change, F.col("valid_from") == F.lit(day))
    moved = sum(table.difference(change, F.col("valid_to") == F.lit(day)))
    return removed + moved, added + moved


def _published(marts: MartFolder, changes: dict[str, Change], day: date) -> list[tuple]:
    """Put changes of the marts that concern one load day in place; one report row per mart."""
    def changed(name: str, table: PartitionedTable) -> tuple[int, int]:
        return table.difference(changes[name]) if name == FACT else versions_changed(table, changes[name], day)

    sizes = {name: (table.read().count(), *changed(name, table)) for name, table in marts.tables.items()}
    marts.publish(changes)
    return [(name, before, removed, added, before - removed + added) for name, (before, removed, added) in sizes.items()]


def repair_marts(raw: DataFrame, marts: MartFolder) -> DataFrame:
    """Correct stored marts in place, so that they equal the full builds over ``raw``.

    This takes over marts from a refresh that left versions open, doubled plays or
    missed some.  Only load dates and parts that hold a wrong row are written again.
    Returns one report row per mart; doing it again changes nothing.
    """
    star, changes, report = Star.from_raw(raw), {}, []
    for name, table in marts.tables.items():
        full = build_fact(by_key_range(raw)) if name == FACT else getattr(star, name)
        change, (before, removed, added) = table.stage_whole(full, grouped=name == FACT)
        if change.values:
            changes[name] = change
        report.append((name, before, removed, added, before - removed + added))
    marts.publish(changes)
    return marts.spark.createDataFrame(report, CHANGES)


def _reloaded(marts: MartFolder, day: date, old: DataFrame, new: DataFrame, raw: DataFrame) -> dict[str, Change]:
    """What the marts have to change after the raw rows ``old`` of a load day gave way to ``new`` in ``raw``."""
    changes, both = {}, old.unionByName(new)
    for name, spec in scd2.SPECS.items():
        table = marts.tables[name]
        values = table.touched(scd2.observations(both, spec))
        other_days = table.read(values).where(F.col("valid_from") != F.lit(day))
        changes[name] = table.stage(scd2.scd2_extend(other_days, new, spec), values, grouped=True)
    table, keys = marts.tables[FACT], both.select("time_track_key").distinct()
    near = in_intervals("time_track_key", key_intervals(both))
    # A play whose first load is gone may still have a later one.
    fresh = write_table(build_fact(raw.where(near).join(keys, "time_track_key", "left_semi")), run_folder(marts.spark, "fresh-plays"))
    stored = table.read().where(near).join(keys, "time_track_key", "left_semi")
    values = table.touched(fresh.select("date_appended").union(stored.select("date_appended")))
    kept = table.read(values).join(keys, "time_track_key", "left_anti")
    changes[FACT] = table.stage(kept.unionByName(fresh), values)
    return changes


def reload_day(polls: DataFrame, artists: DataFrame, albums: DataFrame, raw_path: str, work_folder: str, day: date) -> DataFrame:
    """Load one day again: its raw plays give way to those of its landed polls, and the marts follow.

    Plays that the raw table holds under another date are not added.  The marts in
    ``work_folder/marts`` are to match the raw table before; only load dates and parts
    that the day concerns are written again.  Returns one report row per table; doing it
    again changes nothing.  Polls without any play raise an error instead of emptying the day.
    """
    spark = polls.sparkSession
    raw = read_raw_plays(spark, raw_path).select(*schemas.WIDE_COLUMNS)
    is_day = F.col("date_appended").eqNullSafe(F.lit(day))
    old = write_table(raw.where(is_day), run_folder(spark, "replaced-plays"))
    others = raw.where(~is_day)
    new = stage_polls(polls.where(F.col("load_date") == F.lit(day)), artists, albums, others, work_folder)
    if new.isEmpty():
        raise ValueError(f"the polls of {day} hold no play that is not loaded already")
    marts, table = MartFolder(spark, f"{work_folder}/marts"), raw_table(spark, raw_path)
    changes = _reloaded(marts, day, old, new, others.unionByName(new))
    before = raw.count()
    surplus = [old.exceptAll(new).count(), new.exceptAll(old).count()]
    report = _published(marts, changes, day)
    table.publish(table.stage(new, [day], may_empty=False))
    return spark.createDataFrame([("raw_plays", before, *surplus, before - surplus[0] + surplus[1]), *report], CHANGES)


def restored_plays(raw: DataFrame) -> DataFrame:
    """Fill missing ids and play dates from what the same raw row still says.

    An id is the last part of its URL, if that has the form of an id.  The play date
    follows from the instant in a key that ends in the row's track id.  A value that is
    there stays, even if URL or key contradict it.
    """
    def from_url(kind: str):
        found = F.regexp_extract(f"{kind}_url", r"/([0-9A-Za-z]{22})\z", 1)
        return F.coalesce(F.col(f"{kind}_id"), F.when(found != "", found))

    ids = raw.withColumns({f"{kind}_id": from_url(kind) for kind in ("track", "artist", "album")})
    digits = F.col("time_track_key").substr(F.lit(1), F.length("time_track_key") - F.length("track_id"))
    is_instant = F.endswith("time_track_key", F.col("track_id")) & digits.rlike(r"^[0-9]{11,16}\z")
    seconds = F.when(is_instant, F.left(digits, F.lit(10)).try_cast("bigint"))
    played = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(PACIFIC), F.timestamp_seconds(seconds).cast("timestamp_ntz")))
    return ids.withColumn("played_at", F.coalesce("played_at", played)).select(*raw.columns)


def restore_incomplete_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's raw table with missing ids and play dates filled in."""
    restored = restored_plays(Inputs.open(spark, folder).raw)
    return write_table(restored, f"{run_folder(spark, 'restored')}/raw_plays", ["date_appended"], sort_by=["time_track_key"])


_URL_ID_SQL = "coalesce({0}_id, nullif(regexp_extract({0}_url, '/([0-9A-Za-z]{{22}})$', 1), ''))"
RESTORE_INCOMPLETE_PLAYS_SQL = f"""WITH r AS (SELECT * REPLACE ({', '.join(f"{_URL_ID_SQL.format(kind)} AS {kind}_id" for kind in ("track", "artist", "album"))}) FROM raw_plays),
k AS (SELECT *, CASE WHEN ends_with(time_track_key, track_id) THEN left(time_track_key, length(time_track_key) - length(track_id)) END AS digits FROM r)
SELECT * EXCLUDE (digits) REPLACE (coalesce(played_at, CASE WHEN regexp_full_match(digits, '[0-9]{{11,16}}') THEN
  CAST(timezone('America/Los_Angeles', to_timestamp(CAST(left(digits, 10) AS BIGINT))) AS DATE) END) AS played_at) FROM k"""
