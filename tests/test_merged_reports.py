"""Reports put together from parts, and repeats found by digest, over made-up lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import access
from tallyspark.operators import aggregates as agg
from tallyspark.operators.checks import repeated_lines
from tallyspark.operators.prepare import prepare_sales
from tallyspark.schema import HIERARCHY, RAW_SCHEMA
from tests import fixtures


def _lines(spark):
    raw = fixtures.lines(spark)
    absent = [f for f in RAW_SCHEMA if f.name not in raw.columns]
    return raw.withColumns({f.name: F.lit(None).cast(f.dataType) for f in absent})


def test_parts_of_places_make_the_whole_report(spark):
    lines = prepare_sales(_lines(spark), fixtures.category_map(spark))
    moved = lines.unionByName(lines.withColumns({"rgm": F.lit("R9"), "line_seq": -F.col("line_seq")}))
    merged = agg.merge_parts(agg.report_parts(moved, agg.DISTRIBUTOR, HIERARCHY), agg.DISTRIBUTOR)
    whole = agg.grouped_report(moved, agg.DISTRIBUTOR)
    assert merged.columns == whole.columns
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_repeats_are_told_apart_without_moving_their_texts(spark):
    lines = _lines(spark).where("line_seq <= 2")
    near = lines.where("line_seq = 1").withColumn("brand", F.lit(""))
    shifted = [lines.where("line_seq = 2").withColumns({"asm": F.lit(a), "so": F.lit(b)}) for a, b in (("A1", "2:S"), ("A12:", "S"))]
    found = repeated_lines(lines.unionByName(near).unionByName(lines.where("line_seq = 2")).unionByName(shifted[0]).unionByName(shifted[1]))
    assert [(r.line_seq, r.copies) for r in found.collect()] == [(2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "brand" not in grouped and "_texts" in grouped


def test_only_the_last_day_of_each_place_is_summed(spark):
    lines = prepare_sales(_lines(spark), fixtures.category_map(spark))
    users = spark.createDataFrame([("u", "RGM", ["R1"]), ("v", "SO", ["S3"])], "username string, role string, grants array<string>")
    report = access.per_user_latest_day(lines, users, lambda df, by: df.groupBy(*by).agg(F.sum("qty_kg").cast("double").alias("kg")))
    assert {(r.username, str(r.snapshot_date), r.kg) for r in report.collect()} == {("u", "2024-03-10", 2350.0), ("v", "2024-03-09", -200.0)}
    assert "date_sub(latest_date" in report._jdf.queryExecution().analyzed().toString()
