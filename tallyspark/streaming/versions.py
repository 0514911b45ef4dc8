"""Versioned result tables for micro-batch upserts.

Each micro-batch writes a complete new version ``v=<n>`` of a small result
table, then appends the version number to the table's commit log.  Readers
take the newest version in the log, so a version whose write was cut short
is never read.  Writing version n is idempotent,
so a batch replayed after a failure produces the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version under ``root``, older than ``before`` if given."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.where(F.lit(before is None) | (F.col("version") < (before or 0))).agg(F.max("version")).first()[0]


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` if given), or an empty table."""
    v = latest_version(spark, root, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Record that version n is complete."""
    spark.createDataFrame([(version,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/commits")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write version n in full, then record it in the commit log."""
    df.write.mode("overwrite").parquet(version_path(root, version))
    commit(df.sparkSession, root, version)


def upsert_version(updates: DataFrame, root: str, keys: Sequence[str], version: int) -> None:
    """Write version n as version n-1 with the rows of ``updates`` replacing theirs by key."""
    spark = updates.sparkSession
    previous = read_version(spark, root, updates.schema, before=version)
    kept = previous.join(updates.select(*keys), list(keys), "left_anti")
    write_version(kept.unionByName(updates), root, version)


__all__ = ["latest_version", "read_version", "version_path", "commit", "write_version", "upsert_version"]
