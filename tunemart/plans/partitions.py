"""Parquet tables in which a change rewrites only the partitions it touches.

A change is written to a folder of its own first.  Checks can look at it there,
together with what would stay as it is, before Spark's dynamic partition overwrite
puts it in place of the touched partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunemart.plans.storage import CODEC, clustered, read_or_empty, write_table
from tunemart.session import run_folder


@dataclass(frozen=True)
class Change:
    """The new content (``rows``) of some partitions, named by their values.

    ``may_empty`` is false if each of them is known to have a row.
    """

    values: list
    rows: DataFrame
    may_empty: bool = True


def _removed_and_added() -> list[Column]:
    """Sums over the rows of ``PartitionedTable._surplus``."""
    return [F.sum(F.greatest(sign * F.col("surplus"), F.lit(0))) for sign in (1, -1)]


@dataclass(frozen=True)
class PartitionedTable:
    """A table below ``path`` whose rows all have a ``key``, partitioned by the column ``by``.

    Without ``by``, partitions are made by a hash of the key: a number below ``parts``,
    which ``read`` leaves out.  ``parts`` must stay what it was when the table was first
    written; choose it so that a part has some 100 MB.

    Dynamic overwrite never touches a partition that has no new rows.  One that loses its
    last row therefore keeps a row without a key, which ``read`` leaves out too.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    by: str | None = None
    parts: int = 8
    sort_by: Sequence[str] = ()

    @property
    def column(self) -> str:
        return self.by or "part"

    def _stored(self) -> DataFrame:
        fields = self.schema.fields if self.by else [*self.schema.fields, T.StructField("part", T.IntegerType())]
        return read_or_empty(self.spark, self.path, T.StructType(fields)).where(F.col(self.key).isNotNull())

    @property
    def place(self) -> Column:
        """The partition to which a row belongs."""
        return F.col(self.by) if self.by else F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _placed(self, df: DataFrame) -> DataFrame:
        return df if self.by else df.withColumn("part", self.place)

    def _within(self, values: list) -> Column:
        """True for rows of the given partitions, of which one may be NULL."""
        column = F.col(self.column)
        found = column.isin([v for v in values if v is not None])
        return F.coalesce(found | column.isNull() if None in values else found, F.lit(False))

    def read(self, values: list | None = None) -> DataFrame:
        """The whole table, or only the partitions with the given values."""
        stored = self._stored() if values is None else self._stored().where(self._within(values))
        return stored.select(*self.schema.names)

    def touched(self, df: DataFrame) -> list:
        """Values of the partitions to which rows of ``df`` belong: one per load date or part, never one per row."""
        return [row[0] for row in self._placed(df).select(self.column).distinct().collect()]

    def stage(self, df: DataFrame, values: list | None, may_empty: bool = True, grouped: bool = False) -> Change:
        """Write the new content of some partitions, without changing the table.

        Without ``values`` these are the partitions to which the rows belong.  For
        ``grouped`` see ``write_table``.
        """
        rows = write_table(self._placed(df.select(*self.schema.names)), run_folder(self.spark, "staged"), [self.column],
                           sort_by=self.sort_by, grouped=grouped)
        return Change(self.touched(rows), rows, may_empty=False) if values is None else Change(values, rows, may_empty)

    def stage_whole(self, df: DataFrame, grouped: bool = False) -> tuple[Change, tuple[int, int, int]]:
        """Write ``df`` aside as the whole content: a change of only those partitions in which it differs from the table.

        Also returns how many rows the table has, and how many of them the change removes and
        adds, as ``difference`` counts them.  One comparison of both states tells all of this.
        """
        rows = self.stage(df, [], grouped=grouped).rows
        # One row per load date or part.
        partitions = self._placed(self._surplus(self.read(), rows)).groupBy(self.column).agg(F.sum("stored"), *_removed_and_added()).collect()
        differing = [value for value, _, removed, added in partitions if removed or added]
        emptied = [value for value, stored, removed, added in partitions if stored == removed and not added]
        change = Change(differing, self._with_emptied(rows.where(self._within(differing)), emptied), may_empty=False)
        return change, tuple(sum(row[k] for row in partitions) for k in (1, 2, 3))

    def put(self, df: DataFrame, values: list, may_empty: bool = True, grouped: bool = False) -> None:
        """``stage`` and ``publish`` in one write, for callers that look at nothing in between.

        Old files give way only when all new ones are complete, so ``df`` may read this table.
        """
        rows = self._placed(df.select(*self.schema.names))
        self.publish(Change(values, rows if grouped else clustered(rows, [self.column]), may_empty))

    def preview(self, change: Change) -> DataFrame:
        """The table as it would be after a change."""
        kept = self._stored().where(~self._within(change.values))
        return kept.unionByName(change.rows).select(*self.schema.names)

    def _with_emptied(self, rows: DataFrame, values: list) -> DataFrame:
        """New content together with the rows without a key that stand for partitions left empty."""
        if not values:
            return rows
        emptied = self.spark.createDataFrame([(value,) for value in values], T.StructType([rows.schema[self.column]]))
        return rows.unionByName(emptied, allowMissingColumns=True)

    def publish(self, change: Change) -> None:
        """Put a staged change in place of its partitions; doing it again changes nothing."""
        rows = change.rows
        if change.may_empty:
            filled = {row[0] for row in rows.select(self.column).distinct().collect()}
            rows = self._with_emptied(rows, [value for value in change.values if value not in filled])
        writer = rows.sortWithinPartitions(self.column, *self.sort_by).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(self.column).parquet(self.path, compression=CODEC)

    def replace(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Make ``df`` the whole content, and return it as stored.  For ``grouped`` see ``write_table``."""
        stored = self.touched(self.read())
        if stored:
            change = self.stage(df, None, grouped=grouped)
            emptied = [value for value in stored if value not in change.values]
            self.publish(replace(change, rows=self._with_emptied(change.rows, emptied)))
        else:
            rows = self._placed(df.select(*self.schema.names))
            self.publish(Change([], rows if grouped else clustered(rows, [self.column]), may_empty=False))
        return self.read()

    def _surplus(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Distinct rows of two states: how often the first has each (``stored``), and how much more often than the second (``surplus``)."""
        names = self.schema.names
        before = before.select(*names, F.lit(1).alias("stored"), F.lit(1).alias("surplus"))
        both = before.unionByName(after.select(*names, F.lit(0).alias("stored"), F.lit(-1).alias("surplus")))
        return both.groupBy(*names).agg(F.sum("stored").alias("stored"), F.sum("surplus").alias("surplus"))

    def difference(self, change: Change, among: Column | None = None) -> tuple[int, int]:
        """How many rows a change removes and how many it adds, of all or ``among`` some; equal rows count as often as they occur."""
        some = F.lit(True) if among is None else among
        surplus = self._surplus(self.read(change.values).where(some), change.rows.where(some))
        return tuple(n or 0 for n in surplus.agg(*_removed_and_added()).first())
