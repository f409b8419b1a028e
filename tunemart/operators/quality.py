"""Data-quality checks.

Each check is a named rule on one column.  The ``check_*`` functions return the
offending rows of one rule; ``check_report`` runs many checks on a table and
returns one report row per check with its failure count.

All rules on single rows share one aggregate of ``count_if`` expressions (one
scan, no shuffle).  Uniqueness and relationships count rows per value first, so
a value that most rows hold collapses before the shuffle.  Only the report, a
few rows, ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check: ``check`` on ``column``.

    ``check`` is ``not_null``, ``unique``, ``between_0_100``,
    ``non_negative``, ``relationship`` (needs ``parent`` and ``field``) or a
    name of your own with the SQL condition that offending rows meet in ``violates``.
    """

    column: str
    check: str
    parent: DataFrame | None = None
    field: str | None = None
    violates: str | None = None


def outside(lo: int, hi: int) -> Callable[[Column], Column]:
    """Bounds are inclusive and NULL passes."""
    return lambda col: ~col.between(lo, hi)


def negative(col: Column) -> Column:
    """Zero and NULL pass."""
    return col < 0


# SQL conditions that offending rows meet; a NULL result passes.
ROW_RULES = {
    "not_null": "`{column}` IS NULL",
    "between_0_100": "`{column}` NOT BETWEEN 0 AND 100",
    "non_negative": "`{column}` < 0",
}


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_between(df: DataFrame, col: str, lo: int = 0, hi: int = 100) -> DataFrame:
    """Rows with ``col`` outside [lo, hi]; NULL passes."""
    return df.where(outside(lo, hi)(F.col(col)))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with ``col`` below zero; zero and NULL pass."""
    return df.where(negative(F.col(col)))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value of ``col`` that occurs more than once."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_custom(df: DataFrame, violates: Column | str) -> DataFrame:
    """Rows for which a condition of your own holds; it may use several columns, and NULL passes."""
    return df.where(violates)


def check_report(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: table, column, check name, failures and passed."""
    return counted_check_report(df, table_name, checks).drop("rows_checked")


def counted_check_report(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """``check_report`` with the number of rows in the checked table, ``rows_checked``.

    The report is one SQL statement: rules on rows are counted in one pass, the
    other checks are scalar subqueries, which Spark runs at the same time.
    """
    counts, lookups, parents = ["count(*) AS rows_checked"], ["*"], {}
    for i, check in enumerate(checks):
        column = f"`{check.column}`"
        per_value = f"(SELECT {column}, count(*) AS n FROM {{checked}} WHERE {column} IS NOT NULL GROUP BY {column})"
        if check.check == "unique":
            lookups.append(f"(SELECT count_if(n > 1) FROM {per_value}) AS failures_{i}")
        elif check.check == "relationship":
            parents[f"parent_{i}"] = check.parent
            lookups.append(f"(SELECT coalesce(sum(n), 0) FROM {per_value} AS child LEFT ANTI JOIN {{parent_{i}}} AS parent "
                           f"ON child.{column} = parent.`{check.field}`) AS failures_{i}")
        else:
            rule = check.violates or ROW_RULES[check.check].format(column=check.column)
            counts.append(f"count_if({rule}) AS failures_{i}")
    lines = ", ".join(f"struct('{check.column}' AS column_name, '{check.check}' AS check_name, failures_{i} AS failures)"
                      for i, check in enumerate(checks))
    return df.sparkSession.sql(f"""
        SELECT '{table_name}' AS table_name, column_name, check_name, rows_checked, failures, failures = 0 AS passed
        FROM (SELECT rows_checked, inline(array({lines}))
              FROM (SELECT {", ".join(lookups)} FROM (SELECT {", ".join(counts)} FROM {{checked}})))""", checked=df, **parents)


def check_history(df: DataFrame, checks: Sequence[Check], day: str = "date_appended") -> DataFrame:
    """What checks on rows and unique columns would have found after each load day.

    Returns load_date, column_name, check_name, failures (in all rows up to that day),
    new_failures and passed, for every day of ``df``.  Rows without a day count from the
    start.  Failures are counted on the day that brings them and then added up, so the
    table is read once per unique column and once for all other checks.
    """
    start = F.lit("0001-01-01").cast("date")
    dated = df.withColumn("_day", F.coalesce(F.col(day), start))
    by_row = {f"failures_{i}": check for i, check in enumerate(checks) if check.check != "unique"}
    counted = dated.groupBy("_day").agg(*(
        F.expr(f"count_if({check.violates or ROW_RULES[check.check].format(column=check.column)})").alias(name) for name, check in by_row.items()))
    cells = [F.struct(F.lit(c.column).alias("column_name"), F.lit(c.check).alias("check_name"), F.col(name).alias("n")) for name, c in by_row.items()]
    found = counted.select("_day", F.inline(F.array(*cells)))
    for check in (c for c in checks if c.check == "unique"):
        # A value fails from its second row on; it has one entry per day, however often it repeats.
        days = dated.where(F.col(check.column).isNotNull()).groupBy(check.column, "_day").agg(F.count("*").alias("n"))
        ordered = F.array_sort(F.collect_list(F.struct("_day", "n")))
        repeated = days.groupBy(check.column).agg(F.sum("n").alias("rows"), ordered.alias("days")).where("rows > 1")
        second = F.when(F.col("days")[0]["n"] > 1, F.col("days")[0]["_day"]).otherwise(F.get("days", 1)["_day"])
        arrived = repeated.select(second.alias("_day")).groupBy("_day").agg(F.count("*").alias("n"))
        every_day = counted.select("_day").join(arrived, "_day", "left")
        found = found.unionByName(every_day.select("_day", F.lit(check.column).alias("column_name"), F.lit(check.check).alias("check_name"), F.coalesce("n", F.lit(0)).alias("n")))
    of_check = Window.partitionBy("column_name", "check_name")
    up_to_day = of_check.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = found.withColumn("failures", F.sum("n").over(up_to_day)).where(F.col("_day") != start)
    before = F.coalesce(F.lag("failures").over(of_check.orderBy("_day")), F.lit(0))
    return total.select(
        F.col("_day").alias("load_date"), "column_name", "check_name", "failures", (F.col("failures") - before).alias("new_failures"), (F.col("failures") == 0).alias("passed"))


def all_passed(report: DataFrame) -> bool:
    """True when every check of a report passed (one small aggregate)."""
    return report.agg(F.coalesce(F.min(F.col("passed").cast("int")), F.lit(1))).first()[0] == 1


# The declared checks of the play tables.
REQUIRED_PLAY_COLUMNS = ("time_track_key", "track_id", "artist_id", "album_id", "played_at", "date_appended")
POPULARITY_COLUMNS = ("track_popularity", "artist_popularity", "album_popularity")


def play_table_checks() -> list[Check]:
    """The eleven checks of the raw table and its staging view."""
    return (
        [Check(c, "not_null") for c in REQUIRED_PLAY_COLUMNS]
        + [Check("time_track_key", "unique")]
        + [Check(c, "between_0_100") for c in POPULARITY_COLUMNS]
        + [Check("album_total_tracks", "non_negative")]
    )


def mart_check_report(fact: DataFrame, dim_tracks: DataFrame, dim_artists: DataFrame,
                      dim_albums: DataFrame) -> DataFrame:
    """The eighteen checks of the star schema."""
    return counted_mart_check_report(fact, dim_tracks, dim_artists, dim_albums).drop("rows_checked")


def counted_mart_check_report(fact: DataFrame, dim_tracks: DataFrame, dim_artists: DataFrame,
                              dim_albums: DataFrame) -> DataFrame:
    """``mart_check_report`` with the number of rows in each mart, ``rows_checked``."""
    reports = [
        counted_check_report(dim_artists, "dim_artists", [
            Check("artist_id", "not_null"), Check("artist_popularity", "between_0_100")]),
        counted_check_report(dim_albums, "dim_albums", [
            Check("album_id", "not_null"), Check("album_popularity", "between_0_100"),
            Check("album_total_tracks", "non_negative")]),
        counted_check_report(dim_tracks, "dim_tracks", [
            Check("track_id", "not_null"), Check("track_popularity", "between_0_100"),
            Check("track_length_min", "non_negative")]),
        counted_check_report(fact, "fact_playlog", [
            *[Check(c, "not_null") for c in REQUIRED_PLAY_COLUMNS],
            Check("time_track_key", "unique"),
            Check("track_id", "relationship", dim_tracks, "track_id"),
            Check("artist_id", "relationship", dim_artists, "artist_id"),
            Check("album_id", "relationship", dim_albums, "album_id"),
        ]),
    ]
    return reduce(DataFrame.unionByName, reports)


def sound_play() -> Column:
    """True for raw rows with all required values, popularities from 0 to 100 and no negative count or length."""
    present = [F.col(c).isNotNull() for c in REQUIRED_PLAY_COLUMNS]
    in_range = [~outside(0, 100)(F.col(c)) for c in POPULARITY_COLUMNS]
    not_negative = [~negative(F.col(c)) for c in ("album_total_tracks", "track_length_ms")]
    return F.least(*present, *[F.coalesce(rule, F.lit(True)) for rule in in_range + not_negative])


def missing_required(raw: DataFrame, columns: Sequence[str] = REQUIRED_PLAY_COLUMNS) -> DataFrame:
    """Rows with a NULL in a required column, naming those columns in order."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (
        raw.where(F.greatest(*[F.col(c).isNull() for c in columns]))
        .select(*columns, names.alias("null_columns"))
    )


def offending_values(raw: DataFrame, columns: Sequence[str], violates: Callable[[Column], Column],
                     value_type: str) -> DataFrame:
    """One row per (row, column) whose value violates the predicate."""
    cells = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in columns
    ]))
    return (
        raw.select("time_track_key", "date_appended", cells)
        .where(F.coalesce(violates(F.col("value")), F.lit(False)))
    )


def repeated_keys(raw: DataFrame, key: str = "time_track_key", date_col: str = "date_appended") -> DataFrame:
    """Keys loaded more than once, with load dates and whether the copies agree.

    Few keys repeat, so these are found first and only their rows are compared.
    """
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.join(check_unique(raw, key).select(key), key, "left_semi").select(*raw.columns).groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(date_col).alias("load_dates"),
            F.min(date_col).alias("first_load"),
            F.max(date_col).alias("last_load"),
            F.min(whole).eqNullSafe(F.max(whole)).alias("identical"),
        )
    )


_YEAR = r"^[0-9]{4}\z"
_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def release_text_valid(text: Column, precision: Column) -> Column:
    """Release text matches its stated precision, is a real date and not year 0000."""
    day_ok = text.rlike(_DAY) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    shape = (
        F.when(precision == "year", text.rlike(_YEAR))
        .when(precision == "month", text.rlike(_MONTH))
        .when(precision == "day", day_ok)
        .otherwise(F.lit(False))
    )
    return F.coalesce(shape & ~text.startswith("0000"), F.lit(False))


def release_date_violations(albums: DataFrame) -> DataFrame:
    """Album documents whose release text breaks ``release_text_valid``."""
    return (
        check_custom(albums, ~release_text_valid(F.col("release_date"), F.col("release_date_precision")))
        .select("id", "load_date", "release_date", "release_date_precision")
    )


def interval_violations(dim: DataFrame, key: str) -> DataFrame:
    """Entities whose versions break the history laws.

    One row per id with ``open_versions`` (NULL ``valid_to``) other than 1
    or with overlapping versions.  Overlaps are counted by a sweep over the
    id's start and end events instead of comparing every pair: the number of
    intervals open just before a start is the number of earlier versions it
    overlaps.  Ends sort before starts at the same date, since intervals are
    half-open.
    """
    events = dim.select(
        key,
        F.inline(F.array(
            F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
            F.struct(F.col("valid_to").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
        )),
    ).where(F.col("at").isNotNull())
    w = Window.partitionBy(key).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.sum("delta").over(w), F.lit(0))
    overlaps = (
        events.withColumn("open_before", open_before).where(F.col("kind") == 1)
        .groupBy(key).agg(F.sum("open_before").cast("bigint").alias("overlapping_pairs"))
    )
    opens = dim.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("open_versions"))
    return (
        opens.join(overlaps, key, "left")
        .select(key, "open_versions", F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"))
        .where((F.col("open_versions") != 1) | (F.col("overlapping_pairs") > 0))
    )


def reconcile_fact(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per load date: raw rows, first loads of keys, fact rows and the surplus."""
    raw_rows = raw.where(F.col("date_appended").isNotNull()).groupBy("date_appended").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    firsts = (
        raw.where(F.col("time_track_key").isNotNull() & F.col("date_appended").isNotNull())
        .groupBy("time_track_key").agg(F.min("date_appended").alias("date_appended"))
        .groupBy("date_appended").agg(F.count(F.lit(1)).alias("first_loads"))
    )
    fact_rows = fact.where(F.col("date_appended").isNotNull()).groupBy("date_appended").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    zero = F.lit(0).cast("bigint")
    return (
        raw_rows.join(firsts, "date_appended", "full").join(fact_rows, "date_appended", "full")
        .select(
            "date_appended",
            F.coalesce("raw_rows", zero).alias("raw_rows"),
            F.coalesce("first_loads", zero).alias("first_loads"),
            F.coalesce("fact_rows", zero).alias("fact_rows"),
            (F.coalesce("fact_rows", zero) - F.coalesce("first_loads", zero)).alias("surplus"),
        )
    )
