"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a later step only its own
    tasks, and every step that reads the table sees the same rows.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sound_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    is_sound = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & is_sound)
