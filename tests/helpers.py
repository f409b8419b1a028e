"""Small builders for hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tunemart import schemas


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw play rows; unspecified columns are NULL."""
    names = [f.name for f in schemas.RAW_PLAYS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_PLAYS)


def as_set(df: DataFrame, *cols: str) -> set:
    cols = cols or tuple(df.columns)
    return {tuple(r) for r in df.select(*cols).collect()}
