"""Type-2 history dimensions: one version per entity and load day.

A dimension is described by a ``DimensionSpec`` (key, attributes and how to
derive them from raw rows).  One spec drives the full build, the documented
increment, the look-back refresh and the current-version view, so the same
code serves tracks, artists and albums.

Plan shape of a build: a hash aggregate on (id, day) with a map-side partial
step (plays of a hit song collapse before any shuffle), then one exchange on
the id for the ``lead`` window.  A window partition holds the versions of one
id, at most one per load day, so it stays small however skewed plays are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions import length_minutes, release_day
from tunemart.operators.merge import upsert


@dataclass(frozen=True)
class DimensionSpec:
    """Key, attribute order and derivation of one history dimension."""

    name: str
    key: str
    attributes: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes, "valid_from", "valid_to"]


def _track_attributes(raw: DataFrame) -> DataFrame:
    return raw.withColumn("track_length_min", length_minutes(F.col("track_length_ms")))


def _album_attributes(raw: DataFrame) -> DataFrame:
    return raw.withColumn("album_release_date", release_day(F.col("album_release_date")))


TRACKS = DimensionSpec(
    "dim_tracks", "track_id",
    ("track_name", "track_url", "track_length_min", "track_popularity"),
    _track_attributes,
)
ARTISTS = DimensionSpec(
    "dim_artists", "artist_id",
    ("artist_name", "artist_url", "artist_followers", "artist_popularity"),
    lambda raw: raw,
)
ALBUMS = DimensionSpec(
    "dim_albums", "album_id",
    ("album_name", "album_url", "album_popularity", "album_total_tracks", "album_release_date"),
    _album_attributes,
)
SPECS = {spec.name: spec for spec in (TRACKS, ARTISTS, ALBUMS)}


def daily_observations(raw: DataFrame, key: str, attributes: list[str], day: str = "date_appended") -> DataFrame:
    """Distinct (id, attributes, day) combinations with their play counts.

    NULL is a value like any other here; repeated plays collapse.
    """
    return raw.groupBy(key, *attributes, day).agg(F.count(F.lit(1)).alias("plays"))


def is_observation(spec: DimensionSpec) -> Column:
    """True for raw rows with an id and a load date."""
    return F.col(spec.key).isNotNull() & F.col("date_appended").isNotNull()


def observations(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Raw rows with an id and a load date, as (id, valid_from, attributes)."""
    derived = spec.derive(raw.where(is_observation(spec)))
    return derived.select(spec.key, F.col("date_appended").alias("valid_from"), *spec.attributes)


def one_per_day(obs: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keep the greatest attribute tuple per (id, day), NULL lowest.

    Text compares by code point and case-sensitively, so the survivor does
    not depend on the order rows arrived in.
    """
    best = F.max(F.struct(*spec.attributes)).alias("_v")
    return obs.groupBy(spec.key, "valid_from").agg(best).select(
        spec.key, *[F.col(f"_v.{a}").alias(a) for a in spec.attributes], "valid_from",
    )


def with_validity(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``valid_to`` is the entity's next version date, NULL for the latest."""
    w = Window.partitionBy(spec.key).orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(*spec.columns)


def build_dimension(raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Full build: a version for every load day an entity appears in."""
    return with_validity(one_per_day(observations(raw, spec), spec), spec)


def current_versions(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Open versions (NULL ``valid_to``): the current state of every entity."""
    return dim.where(F.col("valid_to").isNull()).drop("valid_to")


def scd2_increment(target: DataFrame, batch_raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Refresh a dimension as documented: reappearing entities close their
    previous open version.

    Stored versions of the batch's entities count as observations dated
    ``valid_from``; together with the batch's observations they are reduced
    per day and re-windowed, then upserted on (id, valid_from).  Only the
    entities present in the batch are re-windowed; nothing is deleted.  The
    result equals a full build over all rows, whatever order batches come in.
    """
    batch = observations(batch_raw, spec)
    ids = batch.select(spec.key).distinct()
    stored = target.join(ids, spec.key, "left_semi").select(spec.key, "valid_from", *spec.attributes)
    refreshed = with_validity(one_per_day(stored.unionByName(batch), spec), spec)
    untouched = target.join(ids, spec.key, "left_anti").select(*target.columns)
    return untouched.unionByName(refreshed)


def scd2_extend(stored: DataFrame, batch_raw: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The rows of ``scd2_increment`` for callers that write every stored version again anyway.

    Telling the batch's entities from the others would take two joins; without them
    one shuffle on the id serves both the daily rule and the window.
    """
    versions = stored.select(spec.key, "valid_from", *spec.attributes).unionByName(observations(batch_raw, spec))
    return with_validity(one_per_day(versions.repartition(spec.key), spec), spec)


def scd2_lookback(target: DataFrame, raw: DataFrame, spec: DimensionSpec, days: int = 1) -> DataFrame:
    """Refresh a dimension with a look-back window and an upsert.

    Versions are rebuilt only from raw rows loaded on or after the target's
    newest ``valid_from`` minus ``days``, then upserted on (id, valid_from).
    Older versions keep their stored ``valid_to``, so an entity whose previous
    sighting is older than the window ends up with two open versions.  An
    empty target is a first build.
    """
    newest = target.agg(F.max("valid_from")).first()[0]
    if newest is None:
        return build_dimension(raw, spec)
    window = raw.where(F.col("date_appended") >= F.date_sub(F.lit(newest), days))
    fresh = build_dimension(window, spec)
    return upsert(target, fresh, [spec.key, "valid_from"])
