"""The four marts of a star schema, stored as plain Parquet below one folder.

The fact is partitioned by load date, each history dimension by a hash of its id.
New raw rows rewrite the load dates and parts they belong to and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.operators import scd2
from tunemart.operators.fact import build_fact, fact_changes, fact_new_rows, fact_new_rows_strict
from tunemart.operators.keys import by_key_range, in_intervals, key_intervals
from tunemart.plans.partitions import Change, PartitionedTable
from tunemart.plans.storage import append_table, write_table
from tunemart.session import run_folder

DIM_SCHEMAS = {"dim_tracks": schemas.DIM_TRACKS, "dim_artists": schemas.DIM_ARTISTS, "dim_albums": schemas.DIM_ALBUMS}
FACT = "fact_playlog"


class MartFolder:
    """The marts below ``folder``; ``tables`` are their stored tables by name."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = {
            name: PartitionedTable(spark, f"{self.folder}/{name}", schema, scd2.SPECS[name].key, parts=parts)
            for name, schema in DIM_SCHEMAS.items()}
        self.tables[FACT] = PartitionedTable(
            spark, f"{self.folder}/{FACT}", schemas.FACT_PLAYLOG, "time_track_key", by="date_appended", sort_by=("time_track_key",))

    def fact(self) -> DataFrame:
        return self.tables[FACT].read()

    def dimension(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def replace_dimension(self, spec: scd2.DimensionSpec, dim: DataFrame) -> DataFrame:
        """Store ``dim`` as the whole dimension (a first or full build)."""
        return self.tables[spec.name].replace(dim)

    def _touched_parts(self, raw: DataFrame, specs: Iterable[scd2.DimensionSpec] = scd2.SPECS.values()) -> dict[str, list]:
        """Parts of each dimension to which observations of raw rows belong, found in one pass over the rows.

        A single job also fills the cache of persisted rows.  Concurrent jobs would do so
        side by side, and executors would compute the same rows again.
        """
        parts = [F.collect_set(F.when(scd2.is_observation(spec), self.tables[spec.name].place)) for spec in specs]
        return dict(zip([spec.name for spec in specs], raw.agg(*parts).first(), strict=True))

    def _dimension_rows(self, spec: scd2.DimensionSpec, raw: DataFrame, parts: list) -> tuple[DataFrame, list, bool]:
        """New content of the ``parts`` that raw rows touch, as ``PartitionedTable.stage`` takes it."""
        return scd2.scd2_extend(self.tables[spec.name].read(parts), raw, spec), parts, False

    def _fact_rows(self, raw: DataFrame) -> tuple[DataFrame, list, bool]:
        """New content of the load dates that raw rows touch, as ``PartitionedTable.stage`` takes it."""
        table = self.tables[FACT]
        near = table.read().where(in_intervals("time_track_key", key_intervals(raw)))
        changed = write_table(fact_changes(near, raw), run_folder(self.spark, "changed-plays"))
        # Pairs of load dates: as few as the calendar has.
        dates = changed.select("date_appended", "replaced_date").distinct().collect()
        left = {row["replaced_date"] for row in dates} - {None}
        values = [*{row["date_appended"] for row in dates} | left]
        kept = table.read(values).join(changed.select("time_track_key"), "time_track_key", "left_anti")
        return kept.unionByName(changed.drop("replaced_date")), values, bool(left)

    def _dimension_change(self, spec: scd2.DimensionSpec, raw: DataFrame, parts: list) -> Change:
        return self.tables[spec.name].stage(*self._dimension_rows(spec, raw, parts), grouped=True)

    def _fact_change(self, raw: DataFrame, unique: bool) -> Change:
        if self.fact().isEmpty():
            plays = raw.select(*schemas.FACT_COLUMNS) if unique else build_fact(by_key_range(raw))
            return self.tables[FACT].stage(plays, None, grouped=True)
        return self.tables[FACT].stage(*self._fact_rows(raw))

    def stage(self, raw: DataFrame, unique: bool = False) -> dict[str, Change]:
        """Work out what raw rows change in each mart, as concurrent jobs, and write it aside.

        Rows may come in any order and again: of each play the earliest load stays,
        and the dimensions are what a full build over all rows so far would give.
        ``unique`` says that ``raw`` is a table by load date in which every row has a date
        and a key of its own; a first build then takes its plays as they are.
        """
        parts = self._touched_parts(raw)
        with ThreadPoolExecutor(len(self.tables)) as pool:
            steps = {name: pool.submit(self._dimension_change, spec, raw, parts[name]) for name, spec in scd2.SPECS.items()}
            steps[FACT] = pool.submit(self._fact_change, raw, unique)
            return {name: step.result() for name, step in steps.items()}

    def stage_day(self, plays: DataFrame, day: date) -> dict[str, Change]:
        """``stage`` for all plays of one load date, whose keys no other date may have: the fact takes them as they are."""
        parts = self._touched_parts(plays)
        with ThreadPoolExecutor(len(scd2.SPECS)) as pool:
            changes = dict(zip(scd2.SPECS, pool.map(lambda spec: self._dimension_change(spec, plays, parts[spec.name]), scd2.SPECS.values()), strict=True))
        return changes | {FACT: Change([day], plays.select(*schemas.FACT_COLUMNS), may_empty=False)}

    def sizes(self, changes: Mapping[str, Change]) -> dict[str, int]:
        """Rows that each mart has once the changes are in place."""
        counts = [self.tables[name].preview(change).agg(F.lit(name), F.count("*")) for name, change in changes.items()]
        return dict(map(tuple, reduce(DataFrame.union, counts).collect()))

    def publish(self, changes: Mapping[str, Change]) -> None:
        """Put staged changes in place: the dimensions at the same time, then the fact.

        A run that stops in between has not added its plays to the fact, so the next
        one finds them missing and does the same changes again.
        """
        with ThreadPoolExecutor(len(self.tables)) as pool:
            list(pool.map(lambda name: self.tables[name].publish(changes[name]), [name for name in changes if name != FACT]))
        if FACT in changes:
            self.tables[FACT].publish(changes[FACT])

    def refresh(self, raw: DataFrame) -> None:
        """Bring all four marts up to date with raw rows.

        Nothing is checked in between, so the dimensions are written in place while the
        fact's changes are worked out.  The fact comes last, as in ``publish``.
        """
        first, parts = self.fact().isEmpty(), self._touched_parts(raw)
        with ThreadPoolExecutor(len(self.tables)) as pool:
            fact = None if first else pool.submit(self._fact_rows, raw)
            list(pool.map(lambda spec: self._put_dimension(spec, raw, parts[spec.name]), scd2.SPECS.values()))
        if first:
            self.tables[FACT].replace(build_fact(by_key_range(raw)), grouped=True)
        else:
            self.tables[FACT].put(*fact.result())

    def refresh_dimension(self, spec: scd2.DimensionSpec, raw: DataFrame) -> DataFrame:
        """Documented increment of one dimension; rewrites only the parts that hold ids of ``raw``."""
        self._put_dimension(spec, raw, self._touched_parts(raw, [spec])[spec.name])
        return self.dimension(spec.name)

    def _put_dimension(self, spec: scd2.DimensionSpec, raw: DataFrame, parts: list) -> None:
        self.tables[spec.name].put(*self._dimension_rows(spec, raw, parts), grouped=True)

    def lookback_dimension(self, spec: scd2.DimensionSpec, raw: DataFrame) -> DataFrame:
        """Look-back refresh of one dimension (may leave several open versions)."""
        return self.replace_dimension(spec, scd2.scd2_lookback(self.dimension(spec.name), raw, spec))

    def append_fact(self, raw: DataFrame, strict: bool = False) -> DataFrame:
        """Append new plays of ``raw`` to the fact and return the whole fact."""
        current = self.fact()
        new = fact_new_rows_strict(current, raw) if strict else fact_new_rows(current, raw)
        append_table(new.select(*schemas.FACT_COLUMNS), self.tables[FACT].path, ["date_appended"], sort_by=["time_track_key"])
        return self.fact()
