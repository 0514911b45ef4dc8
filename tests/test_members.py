"""Distinct counts from merged bitmaps equal those over the lines. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import access
from tallyspark.plans.recipients import kpi_snapshot_by_user_job, product_performance_by_user_job


def test_merged_bitmaps_count_every_value_once(spark):
    # 300,000 numbers, so that parts fill several bitmaps; every third is used in two places, and some are null.
    lines = spark.range(300_000).select(
        F.lit("r").alias("rgm"), F.concat(F.lit("d"), F.col("id") % 3).alias("dsm"), F.lit("a").alias("asm"), F.concat(F.lit("s"), F.col("id") % 7).alias("so"),
        F.when(F.col("id") % 11 > 0, F.col("id")).alias("inv_num"), (F.col("id") % 5).cast("string").alias("bp_code"))
    lines = lines.union(lines.where("dsm = 'd0'").withColumn("dsm", F.lit("d1")))
    bitmaps = access.member_bitmaps(lines, {"invoices": "inv_num", "distributors": "bp_code"}).cache()
    for by in ([], ["dsm"], ["so"]):
        want = lines.groupBy(*by).agg(F.count_distinct("inv_num"), F.count_distinct("bp_code"))
        assert sorted(access.count_members(bitmaps, ["invoices", "distributors"], by).collect()) == sorted(want.collect())


def test_lines_are_summed_before_they_meet_users(spark, sf0001):
    for job in (kpi_snapshot_by_user_job, product_performance_by_user_job):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        pairings = [i for i, line in enumerate(plan) if "Generate explode" in line and "level" in line]
        assert pairings
        for i in pairings:
            below = [line.lstrip(" :+-") for line in plan[i + 1 :] if depth(line) > depth(plan[i])]
            assert next(x for x in below if x.startswith(("Aggregate", "Join", "Relation"))).startswith("Aggregate")
