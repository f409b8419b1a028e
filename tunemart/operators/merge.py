"""Upserts for tables without MERGE support (plain Parquet)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest, delete nothing.

    Keys must be unique on both sides.  The anti-join ships only the source
    keys; adaptive execution broadcasts them when the batch is small and
    shuffles both sides on the key otherwise.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))
