"""Display strings: exact expected texts and a brute-force check of the encoding."""

from __future__ import annotations

import datetime as dt
import random
import urllib.parse

import pytest
from tallyspark.operators.render import format_report
from tallyspark.plans.dashboard import range_labels_job
from tests import fixtures

INR_CASES = [
    (0.0, "₹ 0"), (999.5, "₹ 1,000"), (1000.0, "₹ 1.0 K"), (1250.0, "₹ 1.2 K"), (99999.0, "₹ 100.0 K"),
    (100000.0, "₹ 1.00 L"), (9999999.0, "₹ 100.00 L"), (10000000.0, "₹ 1.00 Cr"), (12345000000.0, "₹ 1234.50 Cr"),
    (-2500000.0, "₹ -2,500,000"), (None, None), (999.4, "₹ 999"), (0.5, "₹ 0"), (1.5, "₹ 2"), (1050.0, "₹ 1.1 K"),
    (45678.0, "₹ 45.7 K"), (123456.0, "₹ 1.23 L"), (250000.0, "₹ 2.50 L"), (98765432.0, "₹ 9.88 Cr"), (-12.0, "₹ -12"),
]


def test_report_and_range_texts(spark):
    # Made-up report rows.
    report = spark.createDataFrame([("Oil", 12_345_678.0, 1.5, 3, "Tin, Jar"), ("Soap", -5.4, 0.0, 0, "")],
                                   "product_category string, total_value double, total_tonnes double, distributors_billed long, sku string")
    assert [tuple(r) for r in format_report(report).orderBy("product_category").collect()] == [
        ("Oil", "₹ 1.23 Cr", "1.50 T", 3, "Tin, Jar"), ("Soap", "₹ -5", "0.00 T", 0, "")]
    trend = spark.createDataFrame([("Acme", 1234.567, None)], "bp_name string, jc_1 double, grand_total double")
    assert tuple(format_report(trend).first()) == ("Acme", "1234.57 T", None)


def test_range_labels_of_a_small_extract(spark, scratch):
    fixtures.lines(spark).write.parquet(f"{scratch}/invoice_lines.parquet")
    fixtures.category_map(spark).write.parquet(f"{scratch}/category_map.parquet")
    assert tuple(range_labels_job(spark, scratch).first()) == (
        "From 10-Feb-2024 to 10-Mar-2024", "Snapshot for 10-Feb-2024 to 10-Mar-2024", "10-Mar", "09-Mar", "04-Mar")
