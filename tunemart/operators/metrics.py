"""Dashboard tiles and series over the star schema.

All are aggregates over the fact or the as-of star.  Minutes are summed as
decimals so totals are exact, then returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.operators.sessions import latest_start_through
from tunemart.session import PACIFIC


def exact_minutes(col: str = "track_length_min"):
    """Sum of two-decimal minutes, exact, as a double (NULL if none)."""
    return F.sum(F.col(col).cast("decimal(30,2)")).cast("double")


def month_of(col: str = "played_at"):
    return F.trunc(F.col(col), "month")


def unique_count(fact: DataFrame, key: str, name: str) -> DataFrame:
    """One row: the number of distinct non-null values of ``key``."""
    return fact.agg(F.count_distinct(F.col(key)).alias(name))


def total_listening_time(star: DataFrame) -> DataFrame:
    """Total minutes and hours, each play counted at its full track length."""
    return star.agg(
        F.count(F.col("track_length_min")).alias("plays"),
        exact_minutes().alias("total_minutes"),
    ).withColumn("total_hours", F.col("total_minutes") / F.lit(60.0))


def popularity_over_time(star: DataFrame) -> DataFrame:
    """Per play day: plays and the play-weighted mean track popularity."""
    return (
        star.where(F.col("played_at").isNotNull()).groupBy("played_at")
        .agg(F.count(F.lit(1)).alias("plays"), F.avg("track_popularity").alias("avg_track_popularity"))
    )


def plays_in_latest_week(fact: DataFrame, as_of=None) -> DataFrame:
    """Plays per day from the Monday of ``as_of``'s week through ``as_of``.

    ``as_of`` defaults to the newest play date (one scalar reaches the driver).
    """
    if as_of is None:
        as_of = fact.agg(F.max("played_at")).first()[0]
    if as_of is None:
        return fact.groupBy("played_at").agg(F.count(F.lit(1)).alias("plays")).where(F.lit(False))
    monday = F.to_date(F.date_trunc("week", F.lit(as_of)))
    return (
        fact.where((F.col("played_at") >= monday) & (F.col("played_at") <= F.lit(as_of)))
        .groupBy("played_at").agg(F.count(F.lit(1)).alias("plays"))
    )


def lifetime_summary(star: DataFrame) -> DataFrame:
    """All lifetime tiles in one row."""
    return star.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.count_distinct("artist_id").alias("unique_artists"),
        F.count_distinct("album_id").alias("unique_albums"),
        F.min("played_at").alias("first_played"),
        F.max("played_at").alias("last_played"),
        F.count_distinct("date_appended").alias("load_days"),
        exact_minutes().alias("total_minutes"),
    )


def daily_listening(star: DataFrame) -> DataFrame:
    """Per play day: plays, distinct songs and artists, minutes listened."""
    return listening_by(star.where(F.col("played_at").isNotNull()), F.col("played_at"), "played_at")


def listening_by(star: DataFrame, period, name: str) -> DataFrame:
    return star.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.coalesce(exact_minutes(), F.lit(0.0)).alias("minutes"),
    )


def first_heard(fact: DataFrame, key: str) -> DataFrame:
    """Earliest play date of every non-null ``key``."""
    return (
        fact.where(F.col(key).isNotNull() & F.col("played_at").isNotNull())
        .groupBy(key).agg(F.min("played_at").alias("first_played"))
    )


def monthly_listening(star: DataFrame, fact: DataFrame) -> DataFrame:
    """Per calendar month: plays, songs, artists, minutes and new songs."""
    played = star.where(F.col("played_at").isNotNull())
    per_month = listening_by(played, month_of(), "month")
    new = (
        first_heard(fact, "track_id").groupBy(month_of("first_played").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_tracks"))
    )
    return (
        per_month.join(new, "month", "left")
        .withColumn("new_tracks", F.coalesce("new_tracks", F.lit(0)).cast("bigint"))
    )


def new_per_day(fact: DataFrame) -> DataFrame:
    """Per play day: songs and artists heard for the first time."""
    days = fact.where(F.col("played_at").isNotNull()).select("played_at").distinct()
    tracks = first_heard(fact, "track_id").groupBy(F.col("first_played").alias("played_at")).agg(
        F.count(F.lit(1)).alias("new_tracks"))
    artists = first_heard(fact, "artist_id").groupBy(F.col("first_played").alias("played_at")).agg(
        F.count(F.lit(1)).alias("new_artists"))
    return (
        days.join(tracks, "played_at", "left").join(artists, "played_at", "left")
        .select(
            "played_at",
            F.coalesce("new_tracks", F.lit(0)).cast("bigint").alias("new_tracks"),
            F.coalesce("new_artists", F.lit(0)).cast("bigint").alias("new_artists"),
        )
    )


def follower_growth(dim_artists: DataFrame) -> DataFrame:
    """Per artist: followers at first and latest sighting and the growth."""
    known = F.col("artist_followers").isNotNull()
    point = F.struct("valid_from", "artist_followers")
    agg = dim_artists.groupBy("artist_id").agg(
        F.min(F.when(known, point)).alias("_first"),
        F.max(F.when(known, point)).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    growth = F.col("_last.artist_followers") - F.col("_first.artist_followers")
    first = F.col("_first.artist_followers")
    return agg.where(F.col("_first").isNotNull()).select(
        "artist_id",
        F.col("_first.valid_from").alias("first_date"),
        first.alias("first_followers"),
        F.col("_last.valid_from").alias("last_date"),
        F.col("_last.artist_followers").alias("last_followers"),
        "versions",
        growth.alias("growth"),
        F.when(first != 0, growth.cast("double") / first.cast("double") * F.lit(100.0)).alias("growth_pct"),
    )


def popularity_changes(dim_tracks: DataFrame) -> DataFrame:
    """Version-to-version popularity change of every track."""
    w = Window.partitionBy("track_id").orderBy("valid_from")
    return (
        dim_tracks.select(
            "track_id", "valid_from",
            F.lag("valid_from").over(w).alias("previous_from"),
            F.lag("track_popularity").over(w).alias("previous_popularity"),
            F.col("track_popularity").alias("popularity"),
        )
        .where(F.col("previous_from").isNotNull())
        .withColumn("change", F.col("popularity") - F.col("previous_popularity"))
    )


def release_years(fact_with_album: DataFrame) -> DataFrame:
    """Plays and distinct albums per release year of the load-time album version."""
    return (
        fact_with_album.groupBy(F.year("album_release_date").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("album_id").alias("albums"))
    )


def load_delay(fact: DataFrame) -> DataFrame:
    """Plays per load delay in days (load date minus Pacific play date)."""
    return (
        fact.where(F.col("played_at").isNotNull() & F.col("date_appended").isNotNull())
        .groupBy(F.datediff("date_appended", "played_at").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def plays_by_hour(plays: DataFrame, zone: str = PACIFIC) -> DataFrame:
    """Distinct plays per hour of the day in ``zone``; input has play_key, played_ts."""
    local = F.convert_timezone(None, F.lit(zone), F.col("played_ts"))
    return plays.groupBy(F.hour(local).alias("hour")).agg(F.count_distinct("play_key").alias("plays"))


def approx_unique_daily(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per play day: exact plays and a HyperLogLog++ estimate of distinct songs.

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of songs.
    """
    return (
        fact.where(F.col("played_at").isNotNull()).groupBy("played_at")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.approx_count_distinct("track_id", rsd).cast("double").alias("approx_tracks"),
        )
    )


def approx_popularity_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: count, approximate median and 90th percentile popularity.

    ``percentile_approx`` keeps a bounded quantile summary per month and task;
    its rank error is at most n / accuracy.
    """
    rows = star.where(F.col("played_at").isNotNull() & F.col("track_popularity").isNotNull())
    q = F.percentile_approx("track_popularity", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(month_of().alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def plays_by_genre(fact: DataFrame, day_genres: DataFrame) -> DataFrame:
    """Plays and distinct artists per genre of the artist's load-day document.

    A play counts once for each genre its artist's document of that load day
    lists; plays whose artist has no document that day, or one without
    genres, count under a NULL genre.  Documents are reduced to one row per
    (artist, day) first, so the join never multiplies plays.
    """
    docs = day_genres.select(
        "artist_id", F.col("load_date").alias("date_appended"), F.array_distinct("genres").alias("genres"))
    joined = fact.join(docs, ["artist_id", "date_appended"], "left")
    tagged = joined.select("artist_id", F.explode_outer("genres").alias("genre"))
    return tagged.groupBy("genre").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("artist_id").alias("artists"))


def streaks(fact: DataFrame) -> DataFrame:
    """Runs of consecutive play days: first and last day, days and plays.

    A day starts a streak when the day before has no plays.  Every other day
    belongs to the latest start at or before it; that start is found by
    pointer doubling over one row per play day (see
    ``sessions.latest_start_through``), so no step orders all days in one
    task.
    """
    days = (
        fact.where(F.col("played_at").isNotNull()).groupBy("played_at")
        .agg(F.count(F.lit(1)).alias("plays"))
        .withColumn("_bucket", F.unix_date("played_at").cast("bigint"))
    )
    previous = days.select((F.col("_bucket") + 1).alias("_bucket"), F.lit(True).alias("_continues"))
    starts = days.join(previous, "_bucket", "left").select(
        "_bucket", F.when(F.col("_continues").isNull(), F.col("_bucket")).alias("_bucket_start"))
    latest = latest_start_through(starts)
    return (
        days.join(latest, "_bucket")
        .groupBy("_latest")
        .agg(
            F.min("played_at").alias("streak_start"),
            F.max("played_at").alias("streak_end"),
            F.count(F.lit(1)).alias("days"),
            F.sum("plays").alias("plays"),
        )
        .drop("_latest")
    )
