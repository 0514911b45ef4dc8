"""Data checks: chain walk against a plain walk, reconciliation, rankings."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import aggregates as agg
from tallyspark.operators.checks import category_chain_resolution, report_reconciliation
from tallyspark.plans.inputs import prepared
from tallyspark.sources.tables import read_table


def plain_walk(pairs):
    targets = {}
    for key, target in pairs:
        if key is not None and target is not None:
            targets.setdefault(key, set()).add(target)
    out = {}
    for start in {k for k, _ in pairs if k is not None}:
        cur, hops, path, cycle = start, 0, [start], False
        while len(targets.get(cur, ())) == 1 and next(iter(targets[cur])) != cur:
            nxt = next(iter(targets[cur]))
            hops += 1
            if nxt in path:
                cycle = True
                break
            path.append(nxt)
            cur = nxt
        out[start] = (None if cycle else cur, hops, (not cycle) and len(targets.get(cur, ())) >= 2, cycle)
    return out


def test_chain_resolution_on_table(spark, sf001):
    m = read_table(spark, sf001, "category_map")
    got = {r[0]: tuple(r[1:]) for r in category_chain_resolution(m).collect()}
    assert got == plain_walk([(r[0], r[1]) for r in m.collect()])


def test_chain_resolution_cycles_and_ambiguity(spark):
    # Made-up map: a two-step chain, a cycle, an ambiguous key and a self map.
    pairs = [("a", "b"), ("b", "c"), ("x", "y"), ("y", "x"), ("p", "q"), ("p", "r"), ("s", "p"), ("t", "t"),
             ("u", None), (None, "z")]
    m = spark.createDataFrame(pairs, "product_category string, updated_category string")
    got = {r[0]: tuple(r[1:]) for r in category_chain_resolution(m).collect()}
    assert got == plain_walk(pairs)
    assert got["a"] == ("c", 2, False, False)
    assert got["x"] == (None, 2, False, True)
    assert got["s"] == ("p", 1, True, False)


def test_reports_reconcile(spark, sf001):
    assert all(r.balanced for r in report_reconciliation(prepared(spark, sf001)).collect())


def test_distributed_rank_equals_window_rank(spark, sf001):
    trend = agg.period_trend(prepared(spark, sf001)).select("bp_name", "bp_code", "grand_total").repartition(5)
    order = ["bp_name", "bp_code"]
    a = agg.rank_by_tonnes(trend, order, bounded=True, measure="grand_total")
    b = agg.rank_by_tonnes(trend, order, bounded=False, measure="grand_total")
    key = ["display_rank", "bp_name", "bp_code"]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())


def test_approximate_counts_within_five_percent(spark, sf001):
    from tallyspark.plans.dashboard import approx_daily_distributors_job, approx_kpi_snapshot_job

    exact = agg.kpi_snapshot(prepared(spark, sf001)).first()
    approx = approx_kpi_snapshot_job(spark, sf001).first()
    for e, a in ((exact.invoices, approx.approx_invoices), (exact.distributors, approx.approx_distributors),
                 (exact.categories, approx.approx_categories)):
        assert abs(a - e) <= 0.05 * e
    daily = agg.daily_kpi_history(prepared(spark, sf001)).join(approx_daily_distributors_job(spark, sf001), "inv_date")
    bad = daily.where((F.abs(F.col("approx_distributors") - F.col("distributors")) > 0.05 * F.col("distributors"))
                      | (F.abs(F.col("approx_invoices") - F.col("invoices")) > 0.05 * F.col("invoices")))
    assert bad.count() == 0
