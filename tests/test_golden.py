"""Hand-worked expected results on the small edge-case extract."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import aggregates as agg
from tallyspark.operators import filters
from tallyspark.operators.prepare import prepare_sales
from tests import fixtures


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_sales(fixtures.lines(spark), fixtures.category_map(spark)).cache()


def rows(df, order=None):
    out = df.orderBy(*order).collect() if order else df.collect()
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in out]


def test_preparation_keeps_nine_rows(prepared):
    assert sorted(r.line_seq for r in prepared.select("line_seq").collect()) == list(range(1, 10))


def test_date_bounds(prepared):
    assert rows(agg.date_bounds(prepared)) == [(dt.date(2024, 2, 10), dt.date(2024, 3, 10))]


def test_kpis(prepared):
    assert rows(agg.kpi_snapshot(prepared)) == [(10.15, 10606499.5, 7, 4, 3)]
    assert rows(agg.kpi_snapshot(agg.latest_day(prepared))) == [(2.35, 225999.5, 3, 2, 2)]


def test_volume_comparison(prepared):
    assert rows(agg.volume_comparison(prepared)) == [(dt.date(2024, 3, 10), 2.35, -0.2, 3.15)]


def test_product_report(prepared):
    got = rows(agg.rank_by_tonnes(agg.product_performance(prepared), ["product_category"], bounded=True), ["display_rank"])
    assert [r[:5] for r in got] == [
        ("Edible Oil", 625500.0, 9.25, 2, "Tin, Pouch, Jar"),
        ("Unknown", 10000000.0, 1.0, 1, "Unknown"),
        ("Soap", -19000.5, -0.1, 2, "Bar"),
    ]


def test_distributor_report(prepared):
    got = rows(agg.distributor_performance(prepared), [F.col("total_tonnes").desc()])
    assert got == [
        ("B1", "Acme", "W1", "A1", "S1", 600000.0, 85.0, 9.0, 1, "Tin, Pouch, Jar"),
        ("B3", "Best", "W2", "A3", "S3", 9980000.0, 6.0, 0.8, 2, "Bar, Unknown"),
        ("B2", "Acme", "W1", "A2", "S1", 25000.0, 2.0, 0.25, 1, "Tin"),
        ("B4", "Cord", "W2", "A3", "S3", 500.0, 0.0, 0.0, 1, "Jar"),
    ]


def test_manager_reports(prepared):
    order = [F.col("total_tonnes").desc()]
    assert rows(agg.dsm_performance(prepared), order) == [
        ("D1", 625000.0, 9.25, 2), ("D3", 9980500.0, 0.8, 2), ("D2", 999.5, 0.1, 0)]
    assert rows(agg.asm_performance(prepared), order) == [
        ("A1", 600000.0, 9.0, 1), ("A3", 9980500.0, 0.8, 2), ("A2", 25000.0, 0.25, 1), ("Unknown", 999.5, 0.1, 0)]
    assert rows(agg.so_performance(prepared), order) == [
        ("S1", "A1", 600000.0, 9.0, 1), ("S3", "A3", 9980500.0, 0.8, 2), ("S1", "A2", 25000.0, 0.25, 1),
        ("S2", "Unknown", 999.5, 0.1, 0)]


def test_period_trend(prepared):
    got = agg.period_trend(prepared).orderBy(F.col("grand_total").desc()).collect()
    assert [(r.bp_name, r.bp_code, r.jc_2, r.jc_3, r.jc_10, round(r.grand_total, 6)) for r in got] == [
        ("Acme", "B1", 3.0, 6.0, 0.0, 9.0), ("Best", "B3", 0.0, 0.8, 0.0, 0.8),
        ("Acme", "B2", 0.0, 0.25, 0.0, 0.25), ("Cord", "B4", 0.0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("role,grants,kept", [
    ("ADMIN", None, list(range(1, 10))),
    ("RGM", ["R2"], [5, 6, 9]),
    ("DSM", ["D1", "D2"], [1, 2, 3, 4, 7, 8]),
    ("DSM", [], []),
    ("ASM", "A3", [5, 6, 9]),
    ("SO", ["S1"], [1, 2, 3, 7, 8]),
    ("GUEST", None, []),
])
def test_scopes(prepared, role, grants, kept):
    got = filters.scope_for_role(prepared, role, grants)
    assert sorted(r.line_seq for r in got.select("line_seq").collect()) == kept


def test_latest_day_follows_scope(prepared):
    day = agg.latest_day(filters.scope_single(prepared, "RGM", "R2"))
    assert {r.inv_date for r in day.collect()} == {dt.date(2024, 3, 9)}


def test_facets(prepared):
    got = agg.facet_values(prepared, {"rgm": ["R1"], "dsm": ["D1"]}).collect()
    by_facet = {}
    for r in got:
        by_facet.setdefault(r.facet, []).append(r.facet_value)
    assert {k: sorted(v) for k, v in by_facet.items()} == {
        "rgm": ["R1", "R2"], "dsm": ["D1", "D2"], "asm": ["A1", "A2"], "customer_class": ["GT", "MT"],
        "so": ["S1"], "jc_period": ["2", "3"]}


def test_repeated_map_key_repeats_lines(spark):
    prepared = prepare_sales(fixtures.lines(spark), fixtures.category_map(spark, [("Soap", None)]))
    assert prepared.count() == 11


def test_null_map_key_matches_null_category(spark):
    prepared = prepare_sales(fixtures.lines(spark), fixtures.category_map(spark, [(None, "Misc")]))
    assert prepared.where("line_seq = 6").select("product_category").first()[0] == "Misc"
