"""Cross-report invariants, per-user equals single-user scope, and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import access, filters
from tallyspark.operators import aggregates as agg
from tallyspark.plans import dashboard, recipients
from tallyspark.plans.inputs import entitlements, prepared


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_totals_equal_kpis(spark, sf001):
    df = prepared(spark, sf001)
    kpi = agg.kpi_snapshot(df).first()
    for report in (agg.product_performance(df), agg.dsm_performance(df), agg.asm_performance(df), agg.so_performance(df)):
        total = report.agg(F.sum("total_tonnes")).first()[0]
        assert total == pytest.approx(kpi.total_tonnes, rel=1e-9)


def test_per_user_scope_equals_single_user_scope(spark, sf001):
    users = entitlements(spark, sf001)
    pairs = access.scope_by_entitlements(prepared(spark, sf001), users)
    for role in ("RGM", "DSM", "ASM", "SO", "ADMIN", "GUEST"):
        user = users.where(F.col("role") == role).orderBy("username").first()
        if user is None:
            continue
        mine = pairs.where(F.col("username") == user.username).select("line_seq")
        alone = filters.scope_for_role(prepared(spark, sf001), user.role, user.grants).select("line_seq")
        assert sorted(r[0] for r in mine.collect()) == sorted(r[0] for r in alone.collect())


def test_per_user_product_report_equals_own_scope(spark, sf001):
    users = entitlements(spark, sf001)
    everyone = recipients.product_performance_by_user_job(spark, sf001)
    user = users.where(F.col("role") == "ASM").orderBy("username").first()
    own = agg.product_performance(filters.scope_for_role(prepared(spark, sf001), "ASM", user.grants))
    got = sorted(tuple(r)[1:] for r in everyone.where(F.col("username") == user.username).collect())
    assert [g[:2] + (round(g[2], 6),) + g[3:] for g in got] == sorted(
        (r[0], r[1], round(r[2], 6), r[3], r[4]) for r in own.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    df = prepared(spark, sf001)
    a = sorted(tuple(r) for r in agg.distributor_performance(df).collect())
    b = sorted(tuple(r) for r in agg.distributor_performance(df.repartition(13, "line_seq")).collect())
    assert a == b


def test_category_map_is_broadcast(spark, sf001):
    plan = _plan(prepared(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (dashboard.product_performance_job(spark, sf001), dashboard.period_trend_job(spark, sf001),
               recipients.kpi_snapshot_by_user_job(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(dashboard.dsm_performance_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "invoice_lines" in line][0]
    assert "product_group" not in scan and "posted_at" not in scan


def test_latest_day_filter_reaches_scan(spark, sf001):
    plan = _plan(agg.latest_day(prepared(spark, sf001)))
    assert "Subquery" in plan and "SortMergeJoin" not in plan


def test_pairing_lines_with_users_broadcasts_the_user_side(spark, sf001):
    plan = _plan(recipients.kpi_snapshot_by_user_job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    pairs = _plan(access.scope_by_entitlements(prepared(spark, sf001), entitlements(spark, sf001)))
    assert "SortMergeJoin" not in pairs and "BroadcastNestedLoopJoin" not in pairs


def test_scope_filters_reach_the_raw_scan(spark, sf001):
    plan = _plan(dashboard.region_product_slice(spark, sf001))
    scan = [line for line in plan.splitlines() if "invoice_lines" in line][0]
    assert "PushedFilters: [In(rgm, [North])" in scan or "EqualTo(rgm,North)" in scan


def test_raw_selection_keeps_unknown_lines(spark, odd_dir):
    from tallyspark.plans.inputs import prepared as prepared_lines

    chosen = ["Unknown", "North"]
    pushed = prepared_lines(spark, odd_dir, within={"rgm": chosen})
    direct = prepared_lines(spark, odd_dir).where(F.col("rgm").isin(chosen))
    assert sorted(r.line_seq for r in pushed.collect()) == sorted(r.line_seq for r in direct.collect())
    assert pushed.where(F.col("rgm") == "Unknown").count() > 0
