"""Extracts that lack line numbers and optional columns are read like complete ones."""

from __future__ import annotations

import os

import pytest

from tallyspark.operators.aggregates import distributor_performance
from tallyspark.plans.dashboard import (
    detail_rows_job, distributor_performance_job, period_trend_for_categories_job, period_trend_job, period_year_comparison_job,
    product_performance_job, ranked_period_trend_job,
)
from tallyspark.plans.inputs import category_map, raw_lines
from tallyspark.plans.preparation import conform_schema_job, prepare_extract
from tallyspark.schema import OPTIONAL_COLUMNS, PREPARED_COLUMNS, RAW_COLUMNS
from tallyspark.sources.tables import DataError


@pytest.fixture()
def short_extract(spark, sf0001, scratch):
    """The small extract in two files, in line order, without line numbers and optional columns."""
    lines = raw_lines(spark, sf0001).repartitionByRange(2, "line_seq").sortWithinPartitions("line_seq")
    lines.drop("line_seq", "posted_at", *OPTIONAL_COLUMNS).write.parquet(f"{scratch}/invoice_lines.parquet")
    os.symlink(f"{sf0001}/category_map.parquet", f"{scratch}/category_map.parquet")
    return scratch


def test_reports_do_not_need_line_numbers(spark, sf0001, short_extract):
    assert raw_lines(spark, short_extract).select("line_seq").distinct().count() == raw_lines(spark, sf0001).count()
    full, short = (sorted(product_performance_job(spark, d).collect()) for d in (sf0001, short_extract))
    assert full and short == full  # SKU lists follow line order


def test_absent_columns_are_unknown(spark, short_extract):
    rows = detail_rows_job(spark, short_extract)
    assert rows.columns == PREPARED_COLUMNS
    assert {r.brand for r in rows.select("brand").distinct().collect()} == {"Unknown"}


def test_trend_reports_need_periods(spark, short_extract):
    for job in (period_trend_job, period_trend_for_categories_job, ranked_period_trend_job, period_year_comparison_job):
        with pytest.raises(DataError, match="jc_period"):
            job(spark, short_extract)


def test_prepared_extract_has_the_columns_of_the_file(spark, sf0001, short_extract):
    out = f"{short_extract}/prepared"
    lines = prepare_extract(spark, f"{short_extract}/invoice_lines.parquet", category_map(spark, sf0001), out)
    absent = {"line_seq", "posted_at", *OPTIONAL_COLUMNS}
    assert spark.read.parquet(out).columns == [c for c in PREPARED_COLUMNS if c not in absent]
    assert sorted(distributor_performance(lines).collect(), key=repr) == sorted(distributor_performance_job(spark, sf0001).collect(), key=repr)
    assert conform_schema_job(spark, short_extract).columns == [c for c in RAW_COLUMNS if c not in absent]
