"""CSV exports and the prepared snapshot: exact round trips and atomic replacement."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tallyspark.operators import aggregates as agg
from tallyspark.plans import preparation
from tallyspark.plans.inputs import prepared
from tallyspark.schema import PREPARED_COLUMNS, REPORT_LABELS
from tallyspark.sources import snapshots


def test_snapshot_replaces_atomically(spark, sf0001, scratch):
    first = preparation.refresh_prepared_snapshot(spark, sf0001, table_root=scratch)
    n = first.count()
    assert set(first.columns) == set(PREPARED_COLUMNS) | {"inv_month"}
    # A run that writes rows but stops before committing leaves the current snapshot in place.
    stopped = snapshots.with_month(prepared(spark, sf0001)).limit(3).withColumn("run", F.lit("stopped"))
    stopped.write.mode("append").partitionBy("inv_month", "run").parquet(f"{scratch}/months")
    assert snapshots.read_snapshot(spark, scratch, prepared(spark, sf0001).schema).count() == n
    second = preparation.refresh_prepared_snapshot(spark, sf0001, table_root=scratch)
    assert second.count() == n
    assert second.where(F.col("inv_month") != F.date_format("inv_date", "yyyy-MM")).count() == 0


def test_snapshot_month_filter_prunes_partitions(spark, sf0001, scratch):
    from tallyspark.operators.filters import filter_date_range

    snap = preparation.refresh_prepared_snapshot(spark, sf0001, table_root=scratch)
    plan = filter_date_range(snap, dt.date(2025, 3, 1), dt.date(2025, 3, 31))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(inv_month" in plan


def test_labels_cover_report_columns():
    for spec in (agg.PRODUCT, agg.DISTRIBUTOR, agg.DSM, agg.ASM, agg.SO):
        assert all(c in REPORT_LABELS for c in spec.columns)
