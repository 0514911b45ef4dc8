"""Versioned result tables: upserts by key, and replaying a batch changes nothing."""

from __future__ import annotations

from tallyspark.streaming import versions

SCHEMA = "day string, total bigint"


def _table(spark, root):
    return sorted(tuple(r) for r in versions.read_version(spark, root, spark.createDataFrame([], SCHEMA).schema).collect())


def test_upsert_replaces_rows_by_key(spark, scratch):
    versions.upsert_version(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), scratch, ["day"], 0)
    versions.upsert_version(spark.createDataFrame([("b", 5), ("c", 1)], SCHEMA), scratch, ["day"], 1)
    assert _table(spark, scratch) == [("a", 1), ("b", 5), ("c", 1)]


def test_replayed_batch_gives_the_same_table(spark, scratch):
    versions.upsert_version(spark.createDataFrame([("a", 1)], SCHEMA), scratch, ["day"], 0)
    update = spark.createDataFrame([("a", 3), ("b", 1)], SCHEMA)
    versions.upsert_version(update, scratch, ["day"], 1)
    first = _table(spark, scratch)
    versions.upsert_version(update, scratch, ["day"], 1)
    assert _table(spark, scratch) == first == [("a", 3), ("b", 1)]
    assert versions.latest_version(spark, scratch) == 1 and versions.latest_version(spark, scratch, before=1) == 0


def test_uncommitted_version_is_never_read(spark, scratch):
    versions.upsert_version(spark.createDataFrame([("a", 1)], SCHEMA), scratch, ["day"], 0)
    # Rows written for version 1 without a commit record, as when a batch stops part way.
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(versions.version_path(scratch, 1))
    assert _table(spark, scratch) == [("a", 1)]
