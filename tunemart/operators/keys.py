"""Play-key operators: one row per key, and rows not loaded yet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_load_per_key(
    df: DataFrame,
    key: str = "time_track_key",
    date_col: str = "date_appended",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-null key: earliest ``date_col`` (NULL dates last), then
    the greatest ``order`` columns compared left to right, NULL lowest.

    Implemented as ``max`` over a struct whose first field is the negated
    day number, so a single hash aggregate with a map-side partial step does
    the work: repeated copies of a play collapse before the shuffle and no
    window sort is needed.  Output keeps the input column order.
    """
    columns = list(df.columns)
    order = [c for c in (order if order is not None else columns) if c not in (key, date_col)]
    best = F.max(F.struct(
        F.negative(F.unix_date(F.col(date_col))).alias("_first_day"),
        *[F.col(c) for c in order],
        F.col(date_col).alias("_date"),
    )).alias("_best")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c == date_col:
            out.append(F.col("_best._date").alias(date_col))
        elif c in order:
            out.append(F.col(f"_best.{c}").alias(c))
    return picked.select(*out)


def by_key_range(df: DataFrame, key: str = "time_track_key") -> DataFrame:
    """Rows with a key, dealt to tasks by ranges of it.

    A play key starts with the instant of the play, so a task gets plays of few days.
    One shuffle then serves ``first_load_per_key`` as well as a write by load date.
    """
    return df.where(F.col(key).isNotNull()).repartitionByRange(key)


def unseen_first_loads(batch: DataFrame, existing: DataFrame, intervals: list[tuple], key: str = "time_track_key",
                       date_col: str = "date_appended") -> DataFrame:
    """``first_load_per_key`` of the rows whose key does not occur in ``existing``.

    Stored keys within ``intervals`` (see ``key_intervals``) join the batch as loads that
    precede all others; keys whose first load is one of these are dropped.
    """
    seen = existing.select(key).where(in_intervals(key, intervals)).select(
        F.lit(True).alias("_seen"), key, F.lit("0001-01-01").cast("date").alias(date_col))
    both = seen.unionByName(batch.withColumn("_seen", F.lit(False)), allowMissingColumns=True)
    return first_load_per_key(by_key_range(both, key), key, date_col, ["_seen", *batch.columns]).where(~F.col("_seen")).select(*batch.columns)


def unseen_rows(batch: DataFrame, existing: DataFrame, key: str = "time_track_key",
                intervals: list[tuple] | None = None) -> DataFrame:
    """Rows of ``batch`` whose key does not occur (non-null) in ``existing``.

    Repeats inside the batch are kept.  Only the key column of ``existing``
    is read; the anti-join shuffles keys, never whole history rows.  With
    ``intervals`` (those of the batch, see ``key_intervals``) only stored keys
    within them are read; the filter is exact and reaches the Parquet scan,
    where row-group statistics of key-sorted files skip the rest.
    """
    seen = existing.select(key).where(F.col(key).isNotNull())
    if intervals is not None:
        seen = seen.where(in_intervals(key, intervals))
    return batch.join(seen, key, "left_anti").select(*batch.columns)


# The first five digits of a play key change every 100,000 seconds, about once a day.
DAY_DIGITS = 5
MOST_INTERVALS = 64


def key_intervals(df: DataFrame, key: str = "time_track_key") -> list[tuple]:
    """Intervals of keys, one per day of ``df``: together they hold all its non-null keys.

    Days without a play lie in none, so one play that arrives a year late does not
    stretch the rest.  A batch of more than MOST_INTERVALS days gets wider intervals.
    One row per day reaches the driver.
    """
    days = df.where(F.col(key).isNotNull()).groupBy(F.left(key, F.lit(DAY_DIGITS)).alias("day")).agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
    return joined_intervals([(row["least"], row["greatest"]) for row in days.orderBy("day").collect()])


def joined_intervals(intervals: list[tuple]) -> list[tuple]:
    """The same intervals, neighbours joined in equal numbers until there are at most MOST_INTERVALS."""
    step = -(-len(intervals) // MOST_INTERVALS) or 1
    return [(some[0][0], some[-1][1]) for some in (intervals[k : k + step] for k in range(0, len(intervals), step))]


def in_intervals(key: str, intervals: list[tuple]) -> Column:
    """True for keys within one of the intervals."""
    return reduce(or_, (F.col(key).between(least, greatest) for least, greatest in intervals), F.lit(False))
