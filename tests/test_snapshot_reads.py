"""Jobs read a committed prepared snapshot when one is configured."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyspark.plans import dashboard, preparation, recipients
from tallyspark.plans.inputs import use_snapshot

JOBS = [dashboard.scope_single_job, dashboard.filter_date_range_job, dashboard.product_performance_job,
        dashboard.kpi_snapshot_job, dashboard.daily_volume_comparison_job, dashboard.period_trend_job,
        recipients.kpi_snapshot_by_user_job, preparation.prepare_sales_job]


def _rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture()
def snapshot(spark, sf001, scratch):
    preparation.refresh_prepared_snapshot(spark, sf001, table_root=scratch)
    use_snapshot(spark, sf001, scratch)
    yield scratch
    use_snapshot(spark, sf001, None)


def test_snapshot_results_equal_raw_results(spark, sf001, snapshot):
    from_snapshot = {job.__name__: _rows(job(spark, sf001)) for job in JOBS}
    use_snapshot(spark, sf001, None)
    for job in JOBS:
        assert _rows(job(spark, sf001)) == from_snapshot[job.__name__], job.__name__
    use_snapshot(spark, sf001, snapshot)


def test_snapshot_filters_reach_the_scan(spark, sf001, snapshot):
    ranged = dashboard.filter_date_range_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(inv_month" in ranged
    scoped = dashboard.scope_single_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(rgm,South)" in scoped
    assert dashboard.scope_single_job(spark, sf001).columns[-1] == "posted_at"


def test_other_folders_keep_their_own_figures(spark, sf0001, snapshot):
    assert _rows(dashboard.date_bounds_job(spark, sf0001)) and dashboard.scope_single_job(spark, sf0001).inputFiles()[0].startswith(f"file://{sf0001}")
