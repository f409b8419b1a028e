"""Dashboard and reporting jobs over the star schema built from raw plays.

Each job returns a small DataFrame; the ``_SQL`` constants state the same
result in DuckDB SQL over the input tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators import documents, gaps, metrics, quality, ranking, scd2, star
from tunemart.operators.affinity import artist_affinity as affinity
from tunemart.operators.affinity import credits
from tunemart.operators.editions import song_editions as editions
from tunemart.operators.fact import build_fact
from tunemart.operators.transitions import track_transitions
from tunemart.plans.inputs import Inputs
from tunemart.plans.marts import (
    DIM_ALBUMS_SQL,
    DIM_ARTISTS_SQL,
    DIM_TRACKS_SQL,
    FACT_SQL,
    STAR_AS_OF_SQL,
    Star,
)
from tunemart.sources.tables import read_poll_credits, table_path


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_raw(Inputs.open(spark, folder).raw)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(Inputs.open(spark, folder).raw)


_MINUTES_SUM_SQL = "CAST(sum(CAST(track_length_min AS DECIMAL(30,2))) AS DOUBLE)"

# ---------------------------------------------------------------- tiles
UNIQUE_TRACKS_SQL = f"SELECT count(DISTINCT track_id) AS unique_tracks FROM {FACT_SQL}"
UNIQUE_ARTISTS_SQL = f"SELECT count(DISTINCT artist_id) AS unique_artists FROM {FACT_SQL}"


def unique_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """How many different songs were ever played."""
    return metrics.unique_count(_fact(spark, folder), "track_id", "unique_tracks")


def unique_artists(spark: SparkSession, folder: str) -> DataFrame:
    """How many different artists (the album's first artist) were ever played."""
    return metrics.unique_count(_fact(spark, folder), "artist_id", "unique_artists")


TOTAL_LISTENING_TIME_SQL = f"""SELECT count(track_length_min) AS plays, {_MINUTES_SUM_SQL} AS total_minutes,
  {_MINUTES_SUM_SQL} / 60.0 AS total_hours FROM {STAR_AS_OF_SQL}"""


def total_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Total listening time, each play counted at the load-time track length."""
    return metrics.total_listening_time(_star(spark, folder).tracks_as_of())


LIFETIME_SUMMARY_SQL = f"""SELECT count(*) AS plays, count(DISTINCT track_id) AS unique_tracks,
  count(DISTINCT artist_id) AS unique_artists, count(DISTINCT album_id) AS unique_albums,
  min(played_at) AS first_played, max(played_at) AS last_played,
  count(DISTINCT date_appended) AS load_days, {_MINUTES_SUM_SQL} AS total_minutes
FROM {STAR_AS_OF_SQL}"""


def lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All lifetime tiles in one row."""
    return metrics.lifetime_summary(_star(spark, folder).tracks_as_of())


# ---------------------------------------------------------------- series
POPULARITY_OVER_TIME_SQL = f"""SELECT played_at, count(*) AS plays, avg(track_popularity) AS avg_track_popularity
FROM {STAR_AS_OF_SQL} WHERE played_at IS NOT NULL GROUP BY played_at"""


def popularity_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Play-weighted mean popularity of the songs played each day."""
    return metrics.popularity_over_time(_star(spark, folder).tracks_as_of())


PLAYS_IN_LATEST_WEEK_SQL = f"""WITH f AS {FACT_SQL}, m AS (SELECT max(played_at) AS as_of FROM f)
SELECT played_at, count(*) AS plays FROM f, m
WHERE played_at BETWEEN date_trunc('week', as_of) AND as_of GROUP BY played_at"""


def plays_in_latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per day from Monday of the newest play date's week through that date."""
    return metrics.plays_in_latest_week(_fact(spark, folder))


DAILY_LISTENING_SQL = f"""SELECT played_at, count(*) AS plays, count(DISTINCT track_id) AS tracks,
  count(DISTINCT artist_id) AS artists, coalesce({_MINUTES_SUM_SQL}, 0.0) AS minutes
FROM {STAR_AS_OF_SQL} WHERE played_at IS NOT NULL GROUP BY played_at"""


def daily_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, distinct songs and artists, and minutes per play day."""
    return metrics.daily_listening(_star(spark, folder).tracks_as_of())


MONTHLY_LISTENING_SQL = f"""WITH s AS (SELECT * FROM {STAR_AS_OF_SQL} WHERE played_at IS NOT NULL),
firsts AS (SELECT track_id, date_trunc('month', min(played_at))::DATE AS month FROM {FACT_SQL}
           WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY track_id),
agg AS (SELECT date_trunc('month', played_at)::DATE AS month, count(*) AS plays, count(DISTINCT track_id) AS tracks,
  count(DISTINCT artist_id) AS artists, coalesce({_MINUTES_SUM_SQL}, 0.0) AS minutes FROM s GROUP BY 1)
SELECT agg.*, (SELECT count(*) FROM firsts WHERE firsts.month = agg.month) AS new_tracks FROM agg"""


def monthly_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: plays, songs, artists, minutes and songs heard first."""
    s = _star(spark, folder)
    return metrics.monthly_listening(s.tracks_as_of(), s.fact)


NEW_TRACKS_PER_DAY_SQL = f"""WITH f AS (SELECT * FROM {FACT_SQL} WHERE played_at IS NOT NULL),
t AS (SELECT track_id, min(played_at) AS d FROM f WHERE track_id IS NOT NULL GROUP BY 1),
a AS (SELECT artist_id, min(played_at) AS d FROM f WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT played_at, (SELECT count(*) FROM t WHERE t.d = days.played_at) AS new_tracks,
  (SELECT count(*) FROM a WHERE a.d = days.played_at) AS new_artists
FROM (SELECT DISTINCT played_at FROM f) days"""


def new_tracks_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per play day: songs and artists heard for the first time."""
    return metrics.new_per_day(_fact(spark, folder))


ARTIST_FOLLOWER_GROWTH_SQL = f"""WITH d AS {DIM_ARTISTS_SQL},
k AS (SELECT artist_id, min(valid_from) AS first_date, max(valid_from) AS last_date FROM d
      WHERE artist_followers IS NOT NULL GROUP BY 1),
g AS (SELECT k.artist_id, k.first_date, f.artist_followers AS first_followers, k.last_date,
        l.artist_followers AS last_followers,
        (SELECT count(*) FROM d WHERE d.artist_id = k.artist_id) AS versions
      FROM k JOIN d f ON f.artist_id = k.artist_id AND f.valid_from = k.first_date
             JOIN d l ON l.artist_id = k.artist_id AND l.valid_from = k.last_date)
SELECT *, last_followers - first_followers AS growth,
  CASE WHEN first_followers <> 0 THEN (last_followers - first_followers)::DOUBLE / first_followers::DOUBLE * 100.0 END
    AS growth_pct FROM g"""


def artist_follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist: followers at first and latest sighting and the growth."""
    return metrics.follower_growth(_star(spark, folder).dim_artists)


TRACK_POPULARITY_CHANGES_SQL = f"""SELECT * FROM (SELECT track_id, valid_from,
  lag(valid_from) OVER w AS previous_from, lag(track_popularity) OVER w AS previous_popularity,
  track_popularity AS popularity, track_popularity - lag(track_popularity) OVER w AS change
  FROM {DIM_TRACKS_SQL} WINDOW w AS (PARTITION BY track_id ORDER BY valid_from))
WHERE previous_from IS NOT NULL"""


def track_popularity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Version-to-version popularity changes of every track."""
    return metrics.popularity_changes(_star(spark, folder).dim_tracks)


ALBUM_RELEASE_YEARS_SQL = f"""SELECT CAST(year(album_release_date) AS INTEGER) AS release_year, count(*) AS plays,
  count(DISTINCT album_id) AS albums FROM {STAR_AS_OF_SQL} GROUP BY 1"""


def album_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by release year of the album version valid at load time."""
    s = _star(spark, folder)
    with_album = star.attach_load_day(s.fact, s.dim_albums, scd2.ALBUMS, ("album_release_date",))
    return metrics.release_years(with_album)


LATE_ARRIVING_PLAYS_SQL = f"""SELECT CAST(date_appended - played_at AS INTEGER) AS lag_days, count(*) AS plays
FROM {FACT_SQL} WHERE played_at IS NOT NULL AND date_appended IS NOT NULL GROUP BY 1"""


def late_arriving_plays(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after the play date each play reached the fact."""
    return metrics.load_delay(_fact(spark, folder))


GENRE_LISTENING_SQL = f"""WITH f AS {FACT_SQL},
g AS (SELECT id AS artist_id, load_date, list_distinct(arg_max(genres, fetched_at)) AS genres
      FROM artist_snapshots GROUP BY id, load_date),
t AS (SELECT f.artist_id, unnest(CASE WHEN len(g.genres) > 0 THEN g.genres ELSE [NULL] END) AS genre
      FROM f LEFT JOIN g ON g.artist_id = f.artist_id AND g.load_date = f.date_appended)
SELECT genre, count(*) AS plays, count(DISTINCT artist_id) AS artists FROM t GROUP BY genre"""


def genre_listening(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct artists per genre of the artist's load-day document."""
    inputs = Inputs.open(spark, folder)
    return metrics.plays_by_genre(build_fact(inputs.raw), documents.artist_daily_genres(inputs.artists))


LISTENING_STREAKS_SQL = f"""WITH d AS (SELECT played_at, count(*) AS plays FROM {FACT_SQL} WHERE played_at IS NOT NULL
  GROUP BY 1), g AS (SELECT *, played_at - CAST(row_number() OVER (ORDER BY played_at) AS INTEGER) AS grp FROM d)
SELECT min(played_at) AS streak_start, max(played_at) AS streak_end, count(*) AS days,
  CAST(sum(plays) AS BIGINT) AS plays FROM g GROUP BY grp"""


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive play days, for a streak tile."""
    return metrics.streaks(_fact(spark, folder))


# ---------------------------------------------------------------- top lists
def _top_sql(key: str, name: str, dim: str) -> str:
    return f"""WITH c AS (SELECT {key}, count(*) AS plays FROM {FACT_SQL} WHERE {key} IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, {key}) AS INTEGER) AS rank, {key}, plays FROM c)
SELECT r.rank, r.{key}, d.{name}, r.plays FROM r
LEFT JOIN (SELECT {key}, {name} FROM {dim} WHERE valid_to IS NULL) d USING ({key}) WHERE r.rank <= 10"""


TOP_TRACKS_SQL = _top_sql("track_id", "track_name", DIM_TRACKS_SQL)
TOP_ARTISTS_SQL = _top_sql("artist_id", "artist_name", DIM_ARTISTS_SQL)
TOP_ALBUMS_SQL = _top_sql("album_id", "album_name", DIM_ALBUMS_SQL)


def _top(spark: SparkSession, folder: str, spec: scd2.DimensionSpec, name: str) -> DataFrame:
    raw = Inputs.open(spark, folder).raw
    top = ranking.top_counts(build_fact(raw), spec.key, 10)
    current = scd2.current_versions(scd2.build_dimension(raw, spec), spec)
    return ranking.with_names(top, current, spec.key, name).select("rank", spec.key, name, "plays")


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs with play counts and current names."""
    return _top(spark, folder, scd2.TRACKS, "track_name")


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists with play counts and current names."""
    return _top(spark, folder, scd2.ARTISTS, "artist_name")


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played albums with play counts and current names."""
    return _top(spark, folder, scd2.ALBUMS, "album_name")


TOP_TRACKS_BY_MONTH_SQL = f"""SELECT * FROM (SELECT month,
  CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays
  FROM (SELECT date_trunc('month', played_at)::DATE AS month, track_id, count(*) AS plays FROM {FACT_SQL}
        WHERE played_at IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"""


def top_tracks_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs of each calendar month."""
    fact = _fact(spark, folder).where(F.col("played_at").isNotNull() & F.col("track_id").isNotNull())
    return ranking.top_per_group(fact.withColumn("month", metrics.month_of()), "month", "track_id", 10)


# ---------------------------------------------------------------- songs and artists
def song_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Every track id with the song it is an edition of, and the plays of both."""
    raw = Inputs.open(spark, folder).raw
    return editions(raw, build_fact(raw))


def artist_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist rated by closeness to the listener's taste through shared credits, with its latest name."""
    inputs = Inputs.open(spark, folder)
    plays = build_fact(inputs.raw).groupBy("artist_id").agg(F.count("*").alias("plays"))
    names = inputs.artists.groupBy(F.col("id").alias("artist_id")).agg(F.max_by("name", "fetched_at").alias("artist_name"))
    rated = affinity(credits(read_poll_credits(spark, table_path(folder, "play_polls"))), plays)
    return rated.join(names, "artist_id", "left").select("artist_id", "artist_name", "plays", "affinity")


# ---------------------------------------------------------------- approximate
def approx_unique_tracks_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per play day: plays and an estimate of distinct songs (HyperLogLog++)."""
    return metrics.approx_unique_daily(_fact(spark, folder))


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: approximate median and 90th percentile of played-song popularity."""
    return metrics.approx_popularity_quantiles(_star(spark, folder).tracks_as_of())


def approx_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs from one aggregation pass with bounded memory."""
    return ranking.approx_top(_fact(spark, folder), "track_id", 10)


# ---------------------------------------------------------------- raw-table findings
RAW_NOT_NULL_VIOLATIONS_SQL = """SELECT time_track_key, track_id, artist_id, album_id, played_at, date_appended,
  list_filter([CASE WHEN time_track_key IS NULL THEN 'time_track_key' END,
               CASE WHEN track_id IS NULL THEN 'track_id' END,
               CASE WHEN artist_id IS NULL THEN 'artist_id' END,
               CASE WHEN album_id IS NULL THEN 'album_id' END,
               CASE WHEN played_at IS NULL THEN 'played_at' END,
               CASE WHEN date_appended IS NULL THEN 'date_appended' END], lambda x: x IS NOT NULL) AS null_columns
FROM raw_plays WHERE time_track_key IS NULL OR track_id IS NULL OR artist_id IS NULL OR album_id IS NULL
  OR played_at IS NULL OR date_appended IS NULL"""


def raw_not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows missing a required value, naming the missing columns."""
    return quality.missing_required(Inputs.open(spark, folder).raw)


DUPLICATE_PLAY_KEYS_SQL = """SELECT time_track_key, count(*) AS occurrences, count(DISTINCT date_appended) AS load_dates,
  min(date_appended) AS first_load, max(date_appended) AS last_load,
  count(DISTINCT (track_id, track_name, track_url, track_length_ms, track_popularity, artist_id, artist_name,
    artist_url, artist_followers, artist_popularity, album_id, album_name, album_url, album_popularity,
    album_total_tracks, album_release_date, played_at, date_appended)) = 1 AS identical
FROM raw_plays WHERE time_track_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def duplicate_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Play keys loaded more than once, with load dates and whether copies agree."""
    return quality.repeated_keys(Inputs.open(spark, folder).raw)


POPULARITY_OUT_OF_RANGE_SQL = """SELECT * FROM (
  SELECT time_track_key, date_appended, 'track_popularity' AS column_name, track_popularity AS value FROM raw_plays
  UNION ALL SELECT time_track_key, date_appended, 'artist_popularity', artist_popularity FROM raw_plays
  UNION ALL SELECT time_track_key, date_appended, 'album_popularity', album_popularity FROM raw_plays)
WHERE value < 0 OR value > 100"""


def popularity_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every popularity value outside 0..100, one row per offending value."""
    return quality.offending_values(
        Inputs.open(spark, folder).raw, quality.POPULARITY_COLUMNS, quality.outside(0, 100), "int")


NEGATIVE_COUNTS_SQL = """SELECT * FROM (
  SELECT time_track_key, date_appended, 'album_total_tracks' AS column_name,
    CAST(album_total_tracks AS BIGINT) AS value FROM raw_plays
  UNION ALL SELECT time_track_key, date_appended, 'track_length_ms', track_length_ms FROM raw_plays)
WHERE value < 0"""


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative album track counts and track lengths, one row per value."""
    return quality.offending_values(
        Inputs.open(spark, folder).raw, ("album_total_tracks", "track_length_ms"), quality.negative, "bigint")


# ---------------------------------------------------------------- transitions and gaps
NEXT_TRACK_TRANSITIONS_SQL = r"""WITH plays AS (SELECT DISTINCT track_id,
    CAST(digits[1:10] AS BIGINT) * 1000000 + CAST(rpad(digits[11:16], 6, '0') AS BIGINT) AS instant
  FROM (SELECT track_id, time_track_key[1:length(time_track_key) - length(track_id)] AS digits FROM raw_plays
        WHERE suffix(time_track_key, track_id)) WHERE regexp_full_match(digits, '[0-9]{11,16}')),
steps AS (SELECT track_id AS from_track_id, lead(track_id) OVER o AS to_track_id, lead(instant) OVER o - instant AS pause
  FROM plays WINDOW o AS (ORDER BY instant, track_id))
SELECT from_track_id, to_track_id, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_track_id) AS share
FROM steps WHERE pause <= 1800000000 GROUP BY from_track_id, to_track_id"""


def next_track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which song follows which in one sitting, over the whole loaded history."""
    return track_transitions(Inputs.open(spark, folder).raw)


def fill_missing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with metrics of plays loaded without a document taken from the last known ones."""
    return gaps.fill_missing_metrics(Inputs.open(spark, folder).raw)
