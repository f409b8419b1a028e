"""Star-schema jobs: staging, full builds, current versions, star joins and checks.

The constants ending in ``_SQL`` state what a job returns as DuckDB SQL over
the input tables registered as views under their own names; the test suite
compares each job with its statement.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunemart.operators import quality, scd2, star
from tunemart.operators.fact import build_fact
from tunemart.operators.keys import by_key_range, first_load_per_key, in_intervals, key_intervals, unseen_rows
from tunemart.plans.inputs import Inputs
from tunemart.plans.mart_folder import FACT, MartFolder
from tunemart.plans.storage import write_table
from tunemart.session import run_folder
from tunemart.sources import stage_plays as register_staging


@dataclass(frozen=True)
class Star:
    """The four marts as lazy plans over one raw table."""

    fact: DataFrame
    dim_tracks: DataFrame
    dim_artists: DataFrame
    dim_albums: DataFrame

    @classmethod
    def from_raw(cls, raw: DataFrame) -> "Star":
        return cls(
            build_fact(raw),
            scd2.build_dimension(raw, scd2.TRACKS),
            scd2.build_dimension(raw, scd2.ARTISTS),
            scd2.build_dimension(raw, scd2.ALBUMS),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        """The marts as ``refresh_marts`` stored them (for reports over stored marts)."""
        marts = MartFolder(spark, folder)
        return cls(marts.fact(), *map(marts.dimension, scd2.SPECS))

    def as_of(self) -> DataFrame:
        """Every play with the attributes valid on its load date."""
        return star.star_on_load_day(self.fact, self.dim_tracks, self.dim_artists, self.dim_albums)

    def tracks_as_of(self) -> DataFrame:
        """Every play with the track attributes valid on its load date."""
        return star.attach_load_day(self.fact, self.dim_tracks, scd2.TRACKS, ("track_length_min", "track_popularity"))

    def current(self) -> DataFrame:
        return star.star_current(self.fact, self.dim_tracks, self.dim_artists, self.dim_albums)


# ---------------------------------------------------------------- SQL pieces
# Minutes rounded to 2 decimals with halves away from zero, in integer steps.
_MINUTES_SQL = (
    "CASE WHEN track_length_ms >= 0 THEN ((track_length_ms + 300) // 600) / 100.0 "
    "ELSE -((-track_length_ms + 300) // 600) / 100.0 END"
)
# Release text typed as a date; year 0000 and other text give NULL.
_RELEASE_DAY_SQL = """CASE
  WHEN album_release_date LIKE '0000%' THEN NULL
  WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN try_cast(album_release_date || '-01-01' AS DATE)
  WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(album_release_date || '-01' AS DATE)
  WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(album_release_date AS DATE)
END"""


def _dim_sql(key: str, attrs: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"{expr} AS {name}" for name, expr in attrs)
    names = ", ".join(name for name, _ in attrs)
    order = ", ".join(f"{name} DESC NULLS LAST" for name, _ in attrs)
    return f"""(SELECT {key}, {names}, valid_from,
        lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to
  FROM (SELECT *, row_number() OVER (PARTITION BY {key}, valid_from ORDER BY {order}) AS rn
        FROM (SELECT {key}, date_appended AS valid_from, {cols} FROM raw_plays
              WHERE {key} IS NOT NULL AND date_appended IS NOT NULL))
  WHERE rn = 1)"""


DIM_TRACKS_SQL = _dim_sql("track_id", [
    ("track_name", "track_name"), ("track_url", "track_url"),
    ("track_length_min", _MINUTES_SQL), ("track_popularity", "track_popularity"),
])
DIM_ARTISTS_SQL = _dim_sql("artist_id", [
    ("artist_name", "artist_name"), ("artist_url", "artist_url"),
    ("artist_followers", "artist_followers"), ("artist_popularity", "artist_popularity"),
])
DIM_ALBUMS_SQL = _dim_sql("album_id", [
    ("album_name", "album_name"), ("album_url", "album_url"), ("album_popularity", "album_popularity"),
    ("album_total_tracks", "album_total_tracks"), ("album_release_date", _RELEASE_DAY_SQL),
])
FACT_SQL = """(SELECT time_track_key, track_id, artist_id, album_id, played_at, date_appended
  FROM (SELECT *, row_number() OVER (PARTITION BY time_track_key ORDER BY date_appended,
          track_id DESC NULLS LAST, artist_id DESC NULLS LAST, album_id DESC NULLS LAST,
          played_at DESC NULLS LAST) AS rn
        FROM raw_plays WHERE time_track_key IS NOT NULL AND date_appended IS NOT NULL)
  WHERE rn = 1)"""

STAR_AS_OF_SQL = f"""(SELECT f.time_track_key, f.played_at, f.date_appended,
    f.track_id, t.track_name, t.track_length_min, t.track_popularity,
    f.artist_id, a.artist_name, a.artist_followers, a.artist_popularity,
    f.album_id, b.album_name, b.album_popularity, b.album_total_tracks, b.album_release_date
  FROM {FACT_SQL} f
  LEFT JOIN {DIM_TRACKS_SQL} t ON t.track_id = f.track_id AND t.valid_from <= f.date_appended
       AND (t.valid_to IS NULL OR f.date_appended < t.valid_to)
  LEFT JOIN {DIM_ARTISTS_SQL} a ON a.artist_id = f.artist_id AND a.valid_from <= f.date_appended
       AND (a.valid_to IS NULL OR f.date_appended < a.valid_to)
  LEFT JOIN {DIM_ALBUMS_SQL} b ON b.album_id = f.album_id AND b.valid_from <= f.date_appended
       AND (b.valid_to IS NULL OR f.date_appended < b.valid_to))"""


# ---------------------------------------------------------------- staging
STAGE_PLAYS_SQL = "SELECT * FROM raw_plays"


def stage_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw table with its declared schema and register the staging view."""
    return register_staging(Inputs.open(spark, folder).raw)


TRACK_DAILY_OBSERVATIONS_SQL = """SELECT track_id, track_name, track_url, track_length_ms, track_popularity,
  date_appended, count(*) AS plays FROM raw_plays
GROUP BY ALL"""


def track_daily_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct track observations per load day with their play counts."""
    attrs = ["track_name", "track_url", "track_length_ms", "track_popularity"]
    return scd2.daily_observations(Inputs.open(spark, folder).raw, "track_id", attrs)


# ---------------------------------------------------------------- full builds
BUILD_DIM_TRACKS_SQL = f"SELECT * FROM {DIM_TRACKS_SQL}"
BUILD_DIM_ARTISTS_SQL = f"SELECT * FROM {DIM_ARTISTS_SQL}"
BUILD_DIM_ALBUMS_SQL = f"SELECT * FROM {DIM_ALBUMS_SQL}"
BUILD_FACT_PLAYLOG_SQL = f"SELECT * FROM {FACT_SQL}"


def _build_and_write(spark: SparkSession, folder: str, spec: scd2.DimensionSpec) -> DataFrame:
    dim = scd2.build_dimension(Inputs.open(spark, folder).raw, spec)
    return write_table(dim, f"{run_folder(spark, spec.name)}/{spec.name}")


def build_dim_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the track history, written as ``dim_tracks``."""
    return _build_and_write(spark, folder, scd2.TRACKS)


def build_dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the artist history, written as ``dim_artists``."""
    return _build_and_write(spark, folder, scd2.ARTISTS)


def build_dim_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the album history, written as ``dim_albums``."""
    return _build_and_write(spark, folder, scd2.ALBUMS)


def build_fact_playlog(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the play fact, written partitioned by load date."""
    fact = build_fact(Inputs.open(spark, folder).raw)
    return write_table(fact, f"{run_folder(spark, 'fact_playlog')}/fact_playlog", ["date_appended"],
                       sort_by=["time_track_key"])


# ---------------------------------------------------------------- current versions
CURRENT_TRACKS_SQL = f"SELECT * EXCLUDE (valid_to) FROM {DIM_TRACKS_SQL} WHERE valid_to IS NULL"
CURRENT_ARTISTS_SQL = f"SELECT * EXCLUDE (valid_to) FROM {DIM_ARTISTS_SQL} WHERE valid_to IS NULL"
CURRENT_ALBUMS_SQL = f"SELECT * EXCLUDE (valid_to) FROM {DIM_ALBUMS_SQL} WHERE valid_to IS NULL"


def _current(spark: SparkSession, folder: str, spec: scd2.DimensionSpec) -> DataFrame:
    raw = Inputs.open(spark, folder).raw
    return scd2.current_versions(scd2.build_dimension(raw, spec), spec)


def current_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Open version of every track."""
    return _current(spark, folder, scd2.TRACKS)


def current_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Open version of every artist."""
    return _current(spark, folder, scd2.ARTISTS)


def current_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Open version of every album."""
    return _current(spark, folder, scd2.ALBUMS)


# ---------------------------------------------------------------- star joins
STAR_JOIN_CURRENT_SQL = f"""SELECT f.time_track_key, f.played_at, f.date_appended,
    f.track_id, t.track_name, t.track_popularity,
    f.artist_id, a.artist_name, a.artist_followers, a.artist_popularity,
    f.album_id, b.album_name, b.album_popularity
  FROM {FACT_SQL} f
  LEFT JOIN (SELECT * FROM {DIM_TRACKS_SQL} WHERE valid_to IS NULL) t ON t.track_id = f.track_id
  LEFT JOIN (SELECT * FROM {DIM_ARTISTS_SQL} WHERE valid_to IS NULL) a ON a.artist_id = f.artist_id
  LEFT JOIN (SELECT * FROM {DIM_ALBUMS_SQL} WHERE valid_to IS NULL) b ON b.album_id = f.album_id"""

STAR_JOIN_AS_OF_SQL = f"""SELECT * EXCLUDE (album_total_tracks, album_release_date) FROM {STAR_AS_OF_SQL}"""


def star_join_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with the current track, artist and album attributes."""
    return Star.from_raw(Inputs.open(spark, folder).raw).current()


def star_join_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every play with the versions valid on its load date."""
    return Star.from_raw(Inputs.open(spark, folder).raw).as_of()


# ---------------------------------------------------------------- checks
def _play_checks_sql(table: str, view: str) -> str:
    rows = []
    for c in quality.REQUIRED_PLAY_COLUMNS:
        rows.append(f"SELECT '{table}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {view}")
    rows.append(
        f"SELECT '{table}', 'time_track_key', 'unique', (SELECT count(*) FROM (SELECT time_track_key FROM {view} "
        "WHERE time_track_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
    )
    for c in quality.POPULARITY_COLUMNS:
        rows.append(f"SELECT '{table}', '{c}', 'between_0_100', count(*) FILTER (WHERE {c} < 0 OR {c} > 100) FROM {view}")
    rows.append(f"SELECT '{table}', 'album_total_tracks', 'non_negative', "
                f"count(*) FILTER (WHERE album_total_tracks < 0) FROM {view}")
    body = "\nUNION ALL ".join(rows)
    return f"""SELECT c0 AS table_name, c1 AS column_name, c2 AS check_name, CAST(c3 AS BIGINT) AS failures,
  c3 = 0 AS passed FROM (SELECT * FROM ({body}) t(c0, c1, c2, c3))"""


SOURCE_CHECKS_SQL = _play_checks_sql("raw_plays", "raw_plays")
STAGING_CHECKS_SQL = _play_checks_sql("stg_plays", "raw_plays")


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven declared checks on the raw play table."""
    return quality.check_report(Inputs.open(spark, folder).raw, "raw_plays", quality.play_table_checks())


def _check_history_sql() -> str:
    conditions = [(c, "not_null", f"{c} IS NULL") for c in quality.REQUIRED_PLAY_COLUMNS]
    conditions += [(c, "between_0_100", f"{c} < 0 OR {c} > 100") for c in quality.POPULARITY_COLUMNS]
    conditions.append(("album_total_tracks", "non_negative", "album_total_tracks < 0"))
    parts = [f"SELECT load_date, '{c}' AS column_name, '{check}' AS check_name, count(*) FILTER (WHERE {rule}) AS failures FROM s GROUP BY ALL"
             for c, check, rule in conditions]
    parts.append("""SELECT load_date, 'time_track_key', 'unique', count(*) FILTER (WHERE n > 1) FROM
        (SELECT load_date, time_track_key, count(time_track_key) AS n FROM s GROUP BY ALL) GROUP BY ALL""")
    return f"""WITH d AS (SELECT DISTINCT date_appended AS load_date FROM raw_plays WHERE date_appended IS NOT NULL),
s AS (SELECT d.load_date, r.* FROM d JOIN raw_plays r ON r.date_appended IS NULL OR r.date_appended <= d.load_date),
f AS ({" UNION ALL ".join(parts)})
SELECT *, failures - coalesce(lag(failures) OVER (PARTITION BY column_name, check_name ORDER BY load_date), 0) AS new_failures,
  failures = 0 AS passed FROM f"""


CHECK_HISTORY_SQL = _check_history_sql()


def check_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the eleven declared checks would have found in the raw table after each load day."""
    return quality.check_history(Inputs.open(spark, folder).raw, quality.play_table_checks())


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven declared checks on the staging view."""
    staged = register_staging(Inputs.open(spark, folder).raw)
    return quality.check_report(staged, "stg_plays", quality.play_table_checks())


def _mart_checks_sql() -> str:
    def row(table, col, check, cond, src):
        return f"SELECT '{table}', '{col}', '{check}', count(*) FILTER (WHERE {cond}) FROM {src}"

    rows = [
        row("dim_artists", "artist_id", "not_null", "artist_id IS NULL", "dt_a"),
        row("dim_artists", "artist_popularity", "between_0_100", "artist_popularity < 0 OR artist_popularity > 100", "dt_a"),
        row("dim_albums", "album_id", "not_null", "album_id IS NULL", "dt_b"),
        row("dim_albums", "album_popularity", "between_0_100", "album_popularity < 0 OR album_popularity > 100", "dt_b"),
        row("dim_albums", "album_total_tracks", "non_negative", "album_total_tracks < 0", "dt_b"),
        row("dim_tracks", "track_id", "not_null", "track_id IS NULL", "dt_t"),
        row("dim_tracks", "track_popularity", "between_0_100", "track_popularity < 0 OR track_popularity > 100", "dt_t"),
        row("dim_tracks", "track_length_min", "non_negative", "track_length_min < 0", "dt_t"),
    ]
    for c in quality.REQUIRED_PLAY_COLUMNS:
        rows.append(row("fact_playlog", c, "not_null", f"{c} IS NULL", "ft"))
    rows.append("SELECT 'fact_playlog', 'time_track_key', 'unique', (SELECT count(*) FROM (SELECT time_track_key "
                "FROM ft WHERE time_track_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))")
    for col, dim in (("track_id", "dt_t"), ("artist_id", "dt_a"), ("album_id", "dt_b")):
        rows.append(row("fact_playlog", col, "relationship",
                        f"{col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)", "ft"))
    body = "\nUNION ALL ".join(rows)
    return f"""WITH dt_t AS {DIM_TRACKS_SQL}, dt_a AS {DIM_ARTISTS_SQL}, dt_b AS {DIM_ALBUMS_SQL}, ft AS {FACT_SQL}
SELECT c0 AS table_name, c1 AS column_name, c2 AS check_name, CAST(c3 AS BIGINT) AS failures,
  c3 = 0 AS passed FROM (SELECT * FROM ({body}) t(c0, c1, c2, c3))"""


MART_CHECKS_SQL = _mart_checks_sql()


def mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen declared checks on the star schema built from raw plays."""
    s = Star.from_raw(Inputs.open(spark, folder).raw)
    return quality.mart_check_report(s.fact, s.dim_tracks, s.dim_artists, s.dim_albums)


# ---------------------------------------------------------------- refresh run
_REPORT = "table_name string, column_name string, check_name string, rows_checked bigint, failures bigint, passed boolean"


def refresh_marts(raw: DataFrame, marts_folder: str) -> DataFrame:
    """Gate, stage, extend and check: the daily transform run.

    Gate 1 checks the raw table, gate 2 its staging view.  If both pass, the
    changes that plays missing from the marts bring are written aside, and gate 3
    checks the marts as they would be.  Only if it passes too do the changes
    replace the load dates and parts they touch; otherwise the marts stay as they
    were.  The marts equal a full build, whatever the order of loads, and a
    repeated run changes nothing.

    Returns the report rows of every gate that ran, with ``rows_checked``.
    """
    return raw.sparkSession.createDataFrame(gated_refresh(raw, marts_folder), _REPORT)


def _play_gates(plays: DataFrame) -> tuple[list[Row], bool]:
    """Report rows of the gates on the raw table and its staging view, and whether both passed."""
    checks = quality.play_table_checks()
    # One job for both, as they share their aggregates; each has one row per declared check.
    source = quality.counted_check_report(plays, "raw_plays", checks)
    staging = quality.counted_check_report(register_staging(plays), "stg_plays", checks)
    both = source.unionByName(staging).collect()
    first = [row for row in both if row["table_name"] == "raw_plays"]
    report = both if all(row["passed"] for row in first) else first
    return report, all(row["passed"] for row in both)


def _mart_gate(marts: dict[str, DataFrame]) -> list[Row]:
    return quality.counted_mart_check_report(marts[FACT], *[marts[name] for name in scd2.SPECS]).collect()


def gated_refresh(raw: DataFrame, marts_folder: str) -> list[Row]:
    """``refresh_marts`` for callers that act on the report: its rows, at most one per declared check."""
    report, passed = _play_gates(raw)
    if passed:
        marts = MartFolder(raw.sparkSession, marts_folder)
        new = raw if marts.fact().isEmpty() else write_table(unseen_rows(raw, marts.fact()), run_folder(marts.spark, "new-plays"))
        # The first gate has found a load date and a key of its own in every row.
        changes = marts.stage(new, unique=True)
        found = _mart_gate({name: table.preview(changes[name]) for name, table in marts.tables.items()})
        report = report + found
        if all(row["passed"] for row in found):
            marts.publish(changes)
    return report


def _with_repeats(raw: DataFrame, rows: DataFrame, day: date) -> DataFrame:
    """The rows of one load date, with rows of other dates that repeat their keys."""
    others = raw.where(~F.col("date_appended").eqNullSafe(F.lit(day)) & in_intervals("time_track_key", key_intervals(rows)))
    return rows.unionByName(others.join(rows.select("time_track_key"), "time_track_key", "left_semi").select(*raw.columns))


def refresh_day(raw: DataFrame, marts: MartFolder, day: date) -> tuple[list[Row], dict[str, int]]:
    """``gated_refresh`` for marts that lack nothing but rows of one load date, at the cost of that day.

    The gates look at that date's rows, stored rows with the same keys and the parts that
    change.  The changes are worked out and checked while the gates on plays run, and
    dropped if one fails.  Returns the report and the rows that each mart has with them.
    """
    rows = raw.where(F.col("date_appended") == F.lit(day)).persist()
    with ThreadPoolExecutor(2) as pool:
        plays = pool.submit(lambda: _play_gates(_with_repeats(raw, rows, day)))
        changes = marts.stage_day(rows, day)
        sizes = pool.submit(marts.sizes, changes)
        found = _mart_gate({name: change.rows for name, change in changes.items()})
        report, passed = plays.result()
        if passed:
            report = report + found
            if all(row["passed"] for row in found):
                marts.publish(changes)
    rows.unpersist()
    return report, sizes.result()


REFRESH_STAR_SQL = f"""WITH g1 AS ({SOURCE_CHECKS_SQL}), g2 AS ({STAGING_CHECKS_SQL}), g3 AS ({MART_CHECKS_SQL})
SELECT * FROM g1
UNION ALL SELECT * FROM g2 WHERE (SELECT bool_and(passed) FROM g1)
UNION ALL SELECT * FROM g3 WHERE (SELECT bool_and(passed) FROM g1) AND (SELECT bool_and(passed) FROM g2)"""


def refresh_star(spark: SparkSession, folder: str) -> DataFrame:
    """The daily transform run over the folder's raw table; marts go to a run folder."""
    raw = Inputs.open(spark, folder).raw
    return refresh_marts(raw, run_folder(spark, "refresh_star")).drop("rows_checked")


def repair_raw(raw: DataFrame, folder: str) -> DataFrame:
    """Write each play's first sound load to ``folder/raw_plays`` and set unsound rows aside in ``folder/unsound_plays``."""
    sound = quality.sound_play()
    write_table(raw.where(~sound), f"{folder}/unsound_plays")
    firsts = first_load_per_key(by_key_range(raw.where(sound)))
    return write_table(firsts, f"{folder}/raw_plays", ["date_appended"], sort_by=["time_track_key"], grouped=True)


def refresh_repaired_star(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's raw table, then run the daily transform on it, so that all gates run."""
    work = run_folder(spark, "repaired-star")
    return refresh_marts(repair_raw(Inputs.open(spark, folder).raw, work), f"{work}/marts")

