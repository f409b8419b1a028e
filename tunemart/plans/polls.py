"""Jobs over landed polls and documents, and raw-table repair jobs.

``_SQL`` constants state each result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators import documents, metrics, polls, quality, sessions
from tunemart.operators.keys import by_key_range, first_load_per_key, key_intervals, unseen_rows
from tunemart.operators.ranking import most_recent
from tunemart.plans.inputs import Inputs
from tunemart.plans.partitions import PartitionedTable
from tunemart.plans.storage import append_table, read_or_empty
from tunemart.schemas import RAW_PLAYS, WIDE_COLUMNS
from tunemart.session import run_folder

# ---------------------------------------------------------------- SQL pieces
_VALID_TEXT = (
    r"regexp_full_match(item.played_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{3}|\.[0-9]{6})?Z')"
)
# One row per item occurrence with its instant (naive UTC), Pacific date, key and credited artist.
ITEMS_SQL = f"""(SELECT poll_id, load_date, item_index, item, played_ts, track_id,
    CAST(timezone('America/Los_Angeles', timezone('UTC', played_ts)) AS DATE) AS played_date,
    CASE WHEN played_ts IS NOT NULL AND track_id IS NOT NULL THEN
      CAST(epoch_us(played_ts) // 1000000 AS VARCHAR)
      || coalesce(nullif(rtrim(lpad(CAST(epoch_us(played_ts) % 1000000 AS VARCHAR), 6, '0'), '0'), ''), '0')
      || track_id END AS play_key,
    item.track.album.artists[1] AS primary_artist,
    coalesce(len(item.track.album.artists), 0) AS album_artist_count,
    CASE WHEN played_ts IS NULL THEN 'bad_played_at' WHEN track_id IS NULL THEN 'null_track_id'
         WHEN coalesce(len(item.track.album.artists), 0) = 0 THEN 'no_album_artist' END AS reject_reason
  FROM (SELECT *, CASE WHEN {_VALID_TEXT} THEN try_cast(rtrim(item.played_at, 'Z') AS TIMESTAMP) END AS played_ts,
          item.track.id AS track_id
        FROM (SELECT poll_id, load_date, unnest(items) AS item,
                CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index FROM play_polls)))"""

VALID_ITEMS_SQL = f"(SELECT * FROM {ITEMS_SQL} WHERE reject_reason IS NULL)"

ARTIST_DAILY_SQL = """(SELECT id AS artist_id, load_date, arg_max(followers.total, fetched_at) AS followers,
    arg_max(popularity, fetched_at) AS popularity, count(*) AS fetches
  FROM artist_snapshots GROUP BY id, load_date)"""
ALBUM_DAILY_SQL = """(SELECT id AS album_id, load_date, arg_max(popularity, fetched_at) AS popularity,
    arg_max(total_tracks, fetched_at) AS total_tracks, arg_max(release_date, fetched_at) AS release_date,
    count(*) AS fetches
  FROM album_snapshots GROUP BY id, load_date)"""

WIDE_SQL = f"""(SELECT i.play_key AS time_track_key, i.track_id, i.item.track.name AS track_name,
    i.item.track.external_urls['web'] AS track_url, i.item.track.duration_ms AS track_length_ms,
    i.item.track.popularity AS track_popularity,
    i.primary_artist.id AS artist_id, i.primary_artist.name AS artist_name,
    i.primary_artist.external_urls['web'] AS artist_url,
    ad.followers AS artist_followers, ad.popularity AS artist_popularity,
    i.item.track.album.id AS album_id, i.item.track.album.name AS album_name,
    i.item.track.album.external_urls['web'] AS album_url,
    bd.popularity AS album_popularity, bd.total_tracks AS album_total_tracks,
    bd.release_date AS album_release_date, i.played_date AS played_at, i.load_date AS date_appended
  FROM {VALID_ITEMS_SQL} i
  LEFT JOIN {ARTIST_DAILY_SQL} ad ON ad.artist_id = i.primary_artist.id AND ad.load_date = i.load_date
  LEFT JOIN {ALBUM_DAILY_SQL} bd ON bd.album_id = i.item.track.album.id AND bd.load_date = i.load_date)"""

_OTHER_WIDE = [c for c in WIDE_COLUMNS if c not in ("time_track_key", "date_appended")]
FIRST_LOADS_SQL = f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY time_track_key
    ORDER BY date_appended, {', '.join(f'{c} DESC NULLS LAST' for c in _OTHER_WIDE)}) AS rn FROM {WIDE_SQL})
  WHERE rn = 1)"""


def flattened(inputs: Inputs) -> DataFrame:
    """Wide rows of every valid poll item, enriched with daily documents."""
    return polls.flatten_plays(
        inputs.polls, documents.artist_daily_state(inputs.artists), documents.album_daily_state(inputs.albums))


# ---------------------------------------------------------------- polls
FLATTEN_PLAYS_SQL = f"SELECT * FROM {WIDE_SQL}"


def flatten_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid poll item as a 19-column wide play row."""
    return flattened(Inputs.open(spark, folder))


REJECTED_POLL_ITEMS_SQL = f"""SELECT poll_id, load_date, item_index, item.played_at AS played_at, track_id,
  reject_reason AS reason FROM {ITEMS_SQL} WHERE reject_reason IS NOT NULL"""


def rejected_poll_items(spark: SparkSession, folder: str) -> DataFrame:
    """Poll items that cannot become a play, with the reason."""
    return polls.rejected_items(Inputs.open(spark, folder).polls)


EXPLODE_POLL_ITEMS_SQL = f"""SELECT poll_id, load_date, item_index, played_ts, played_date, play_key, track_id,
  item.track.album.id AS album_id, primary_artist.id AS primary_artist_id, CAST(album_artist_count AS INTEGER)
  AS album_artist_count FROM {ITEMS_SQL}"""


def explode_poll_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every poll item with its instant, Pacific date, play key and credited artist."""
    return polls.explode_poll_items(Inputs.open(spark, folder).polls)


UNSEEN_POLL_PLAYS_SQL = f"""SELECT poll_id, play_key AS time_track_key, track_id, played_date AS played_at,
  load_date AS date_appended FROM {VALID_ITEMS_SQL}
WHERE play_key NOT IN (SELECT time_track_key FROM raw_plays WHERE time_track_key IS NOT NULL)"""


def unseen_poll_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Valid poll plays whose key the raw table does not hold; repeats kept."""
    inputs = Inputs.open(spark, folder)
    plays = polls.valid_items(inputs.polls).select(
        "poll_id", F.col("play_key").alias("time_track_key"), "track_id",
        F.col("played_date").alias("played_at"), F.col("load_date").alias("date_appended"),
    )
    return unseen_rows(plays, inputs.raw, intervals=key_intervals(plays))


ARTIST_SNAPSHOT_DAILY_SQL = f"SELECT * FROM {ARTIST_DAILY_SQL}"
ALBUM_SNAPSHOT_DAILY_SQL = f"""SELECT album_id, load_date, popularity, total_tracks, release_date,
  {"CASE WHEN release_date LIKE '0000%' THEN NULL"
   " WHEN regexp_full_match(release_date, '[0-9]{4}') THEN try_cast(release_date || '-01-01' AS DATE)"
   " WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}') THEN try_cast(release_date || '-01' AS DATE)"
   " WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(release_date AS DATE) END"}
  AS release_day, fetches FROM {ALBUM_DAILY_SQL}"""


def artist_snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Artist documents reduced to one state per artist and load date."""
    return documents.artist_daily_state(Inputs.open(spark, folder).artists)


def album_snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Album documents reduced to one state per album and load date."""
    return documents.album_daily_state(Inputs.open(spark, folder).albums)


def distinct_plays(inputs: Inputs) -> DataFrame:
    """Valid poll plays, one row per play key (instant and track follow from it)."""
    return (
        polls.valid_items(inputs.polls)
        .select("play_key", "track_id", "played_ts", "played_date").distinct()
    )


RECENT_PLAYS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY played_ts DESC, track_id) AS INTEGER) AS rank,
  play_key AS time_track_key, track_id, played_ts, played_date AS played_at
FROM (SELECT DISTINCT play_key, track_id, played_ts, played_date FROM {VALID_ITEMS_SQL})
QUALIFY rank <= 50"""


def recent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most recent distinct plays seen in the landed polls."""
    plays = distinct_plays(Inputs.open(spark, folder)).select(
        F.col("play_key").alias("time_track_key"), "track_id", "played_ts",
        F.col("played_date").alias("played_at"),
    )
    return most_recent(plays, "played_ts", "track_id", 50)


LISTENING_BY_HOUR_SQL = f"""SELECT CAST(hour(timezone('America/Los_Angeles', timezone('UTC', played_ts))) AS INTEGER)
  AS hour, count(DISTINCT play_key) AS plays FROM {VALID_ITEMS_SQL} GROUP BY 1"""


def listening_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plays per hour of the day, US Pacific time."""
    return metrics.plays_by_hour(distinct_plays(Inputs.open(spark, folder)))


LISTENING_SESSIONS_SQL = f"""WITH p AS (SELECT DISTINCT play_key, track_id, played_ts FROM {VALID_ITEMS_SQL}),
f AS (SELECT *, CASE WHEN lag(played_ts) OVER w IS NULL
                       OR played_ts - lag(played_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (ORDER BY played_ts, play_key)),
g AS (SELECT *, sum(s) OVER (ORDER BY played_ts, play_key ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT min(played_ts) AS session_start, max(played_ts) AS session_end, count(*) AS plays,
  count(DISTINCT track_id) AS tracks FROM g GROUP BY sid"""


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of plays separated by pauses longer than 30 minutes."""
    return sessions.sessions(distinct_plays(Inputs.open(spark, folder)))


MISSING_DOCUMENTS_SQL = f"""WITH v AS {VALID_ITEMS_SQL}
SELECT 'artist' AS kind, primary_artist.id AS id, load_date, count(DISTINCT play_key) AS plays FROM v
WHERE NOT EXISTS (SELECT 1 FROM artist_snapshots d WHERE d.id = v.primary_artist.id AND d.load_date = v.load_date)
GROUP BY 2, 3
UNION ALL
SELECT 'album', item.track.album.id, load_date, count(DISTINCT play_key) FROM v
WHERE NOT EXISTS (SELECT 1 FROM album_snapshots d WHERE d.id = v.item.track.album.id AND d.load_date = v.load_date)
GROUP BY 2, 3"""


def missing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Artists and albums seen by polls on a load day without a document that day."""
    inputs = Inputs.open(spark, folder)
    items = polls.valid_items(inputs.polls)
    seen = items.select(
        F.inline(F.array(
            F.struct(F.lit("artist").alias("kind"), F.col("primary_artist.id").alias("id")),
            F.struct(F.lit("album").alias("kind"), F.col("item.track.album.id").alias("id")),
        )),
        "load_date", "play_key",
    )
    docs = (
        inputs.artists.select(F.lit("artist").alias("kind"), "id", "load_date")
        .unionByName(inputs.albums.select(F.lit("album").alias("kind"), "id", "load_date"))
        .distinct()
    )
    return (
        seen.join(docs, ["kind", "id", "load_date"], "left_anti")
        .groupBy("kind", "id", "load_date").agg(F.count_distinct("play_key").alias("plays"))
    )


RELEASE_DATE_CHECK_SQL = """SELECT id, load_date, release_date, release_date_precision FROM album_snapshots
WHERE NOT coalesce(CASE release_date_precision
    WHEN 'year' THEN regexp_full_match(release_date, '[0-9]{4}')
    WHEN 'month' THEN regexp_full_match(release_date, '[0-9]{4}-(0[1-9]|1[0-2])')
    WHEN 'day' THEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(release_date AS DATE) IS NOT NULL
    ELSE false END AND NOT starts_with(release_date, '0000'), false)"""


def release_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Album documents whose release text does not match its precision (user check)."""
    return quality.release_date_violations(Inputs.open(spark, folder).albums)


# ---------------------------------------------------------------- raw rebuild and repair
BACKFILL_RAW_FROM_POLLS_SQL = f"SELECT * FROM {FIRST_LOADS_SQL}"


def raw_table(spark: SparkSession, path: str) -> PartitionedTable:
    """A raw play table without keyless rows, by load date."""
    return PartitionedTable(spark, path, RAW_PLAYS, "time_track_key", by="date_appended", sort_by=("time_track_key",))


def backfill_raw(inputs: Inputs, path: str) -> DataFrame:
    """Make the raw table at ``path`` hold one row per play key over all valid poll items: the first load wins."""
    return raw_table(inputs.spark, path).replace(first_load_per_key(by_key_range(flattened(inputs))), grouped=True)


def backfill_raw_from_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw table from all landed polls."""
    return backfill_raw(Inputs.open(spark, folder), f"{run_folder(spark, 'backfill')}/raw_plays")


_OTHER_RAW = [c for c in WIDE_COLUMNS if c not in ("time_track_key", "date_appended")]
DEDUPE_RAW_HISTORY_SQL = f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY time_track_key
    ORDER BY date_appended NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in _OTHER_RAW)}) AS rn
  FROM raw_plays WHERE time_track_key IS NOT NULL) WHERE rn = 1"""


def dedupe_raw(raw: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Make the raw table at ``path`` hold the first load of each key of ``raw``; keyless rows are set aside.

    ``raw`` may be that same table: its new content is complete before any of it is replaced.
    Rows that were set aside before are not added again.
    """
    keyless = raw.where(F.col("time_track_key").isNull())
    append_table(keyless.exceptAll(read_or_empty(raw.sparkSession, quarantine_path, raw.schema)), quarantine_path)
    return raw_table(raw.sparkSession, path).replace(first_load_per_key(by_key_range(raw)), grouped=True)


def dedupe_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the raw table: one row per key (first load), keyless rows set aside."""
    work = run_folder(spark, "dedupe_raw")
    return dedupe_raw(Inputs.open(spark, folder).raw, f"{work}/raw_plays", f"{work}/quarantine_no_key")


LOAD_HIGH_WATER_SQL = """SELECT table_name, high_water, CAST(high_water - INTERVAL 1 DAY AS DATE) AS lookback_cutoff,
  n AS rows FROM (
  SELECT 'raw_plays' AS table_name, max(date_appended) AS high_water, count(*) AS n FROM raw_plays
  UNION ALL SELECT 'play_polls', max(load_date), count(*) FROM play_polls
  UNION ALL SELECT 'artist_snapshots', max(load_date), count(*) FROM artist_snapshots
  UNION ALL SELECT 'album_snapshots', max(load_date), count(*) FROM album_snapshots)"""


def load_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load date, look-back cutoff and row count of every input table."""
    inputs = Inputs.open(spark, folder)

    def mark(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.agg(F.max(col).alias("high_water"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "high_water",
            F.date_sub("high_water", 1).alias("lookback_cutoff"), "rows",
        )

    return (
        mark(inputs.raw, "raw_plays", "date_appended")
        .unionByName(mark(inputs.polls, "play_polls", "load_date"))
        .unionByName(mark(inputs.artists, "artist_snapshots", "load_date"))
        .unionByName(mark(inputs.albums, "album_snapshots", "load_date"))
    )
