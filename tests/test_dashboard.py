"""One viewer's composed report: scope, cascade, window and view with role checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import aggregates as agg
from tallyspark.operators.filters import AccessError
from tallyspark.operators.prepare import prepare_sales
from tallyspark.plans.dashboard import dashboard_window, run_report
from tests import fixtures


@pytest.fixture(scope="module")
def lines(spark):
    return prepare_sales(fixtures.lines(spark), fixtures.category_map(spark)).cache()


def test_default_window_is_latest_selected_day(lines):
    selected, windowed, anchor = dashboard_window(lines, "RGM", ["R2"])
    assert {r.inv_date for r in windowed.collect()} == {dt.date(2024, 3, 9)}
    assert selected.count() == 3


def test_product_view_for_admin_over_all_dates(lines):
    got = run_report(lines, "ADMIN", None, "Product", use_dates=False).collect()
    assert [(r.product_category, round(r.total_tonnes, 6)) for r in got] == [
        ("Edible Oil", 9.25), ("Unknown", 1.0), ("Soap", -0.1)]


def test_trend_view_with_categories(lines):
    got = run_report(lines, "ADMIN", None, "Trend", use_dates=False, categories=["Soap"]).collect()
    assert [(r.bp_code, round(r.grand_total, 6)) for r in got] == [("B3", -0.2)]


def test_explicit_range_and_selection(lines):
    got = run_report(lines, "SO", ["S1"], "SO", selections={"jc_period": ["3"]},
                     start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 10))
    assert [(r.so, r.asm, round(r.total_tonnes, 6)) for r in got.collect()] == [("S1", "A1", 6.0), ("S1", "A2", 0.25)]


@pytest.mark.parametrize("role,view,selections", [
    ("SO", "DSM", {}), ("ASM", "DSM", {}), ("GUEST", "SO", {}), ("ASM", "Product", {"dsm": ["D1"]}),
    ("SO", "Product", {"customer_class": ["GT"]}),
])
def test_forbidden_requests_raise(lines, role, view, selections):
    with pytest.raises(AccessError):
        run_report(lines, role, ["x"], view, selections=selections)


def test_whole_data_returns_lines(lines):
    got = run_report(lines, "DSM", ["D1", "D2"], "Whole Data", use_dates=False)
    assert sorted(r.line_seq for r in got.collect()) == [1, 2, 3, 4, 7, 8]
    assert got.columns == lines.columns


def test_volume_comparison_uses_window_end(lines):
    selected, _, anchor = dashboard_window(lines, "ADMIN", None, start=dt.date(2024, 3, 9), end=dt.date(2024, 3, 10))
    got = agg.volume_comparison(selected, anchor=dt.date(2024, 3, 10)).first()
    assert (round(got.anchor_tonnes, 6), round(got.previous_tonnes, 6), round(got.week_tonnes, 6)) == (2.35, -0.2, 3.15)
    assert selected.where(F.col("inv_date") < dt.date(2024, 3, 9)).count() > 0
