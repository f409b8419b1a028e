"""Writing and reading the Parquet tables that the jobs produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Play rows are mostly ids and links, which this codec stores in much less space than Spark's default.
CODEC = "zstd"


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without it every task writes a file into every partition it holds rows
    for (tasks x dates small files).  The ``rebalance`` hint shuffles on the
    partition columns and lets adaptive execution split large partitions and
    merge small ones toward the advisory size, so files stay few and evenly
    sized however skewed the dates are.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def missing_path(exc: Exception) -> bool:
    """True when a read failed only because the table does not exist yet."""
    return isinstance(exc, AnalysisException) and exc.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one with ``schema`` if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except Exception as exc:
        if missing_path(exc):
            return spark.createDataFrame([], schema)
        raise


def _sorted(df: DataFrame, sort_by: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Order rows inside each task by the partition columns, then ``sort_by``.

    A partitioned write needs its input ordered by the partition columns;
    leading with them satisfies that, so Spark adds no sort of its own that
    would discard the ``sort_by`` order inside each file.
    """
    return df.sortWithinPartitions(*partition_by, *sort_by) if sort_by else df


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                sort_by: Sequence[str] = (), grouped: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    ``sort_by`` orders rows inside each file, so row-group statistics on
    those columns let later range filters skip data.  ``grouped`` says that each
    task holds few of the output partitions already, which saves a shuffle.
    """
    writer = _sorted(df if grouped else clustered(df, partition_by), sort_by, partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=CODEC)
    return read_back(df.sparkSession, path, df)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), grouped: bool = False) -> None:
    """Append ``df`` to a Parquet table (see ``write_table``); files appear only when the job commits."""
    writer = _sorted(df if grouped else clustered(df, partition_by), sort_by, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=CODEC)


def append_row(spark: SparkSession, path: str, schema: T.StructType, values: Sequence) -> None:
    """Append one row to a small log table; literals need no Python worker."""
    row = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(values, schema.fields, strict=True)]
    spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(path)
