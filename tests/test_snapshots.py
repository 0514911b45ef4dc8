"""A snapshot brought up to date month by month. All lines are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import dashboard, preparation
from tallyspark.plans.inputs import latest_day_lines, prepared, use_snapshot
from tallyspark.sources import snapshots

SCHEMA = "inv_date date, a string, b string, n decimal(24,6)"
OLD = [("2024-01-05", "x", None, 1), ("2024-01-05", "x", None, 1), ("2024-01-09", "y", "z", None), ("2024-02-01", "x", None, 2),
       ("2024-03-01", "p", None, 3), ("2024-03-02", "q", "r", 4), ("2024-05-01", None, "w", 5)]


def table(spark, rows):
    return spark.createDataFrame(rows, "d string, a string, b string, n int").select(
        F.col("d").cast("date").alias("inv_date"), "a", "b", F.col("n").cast("decimal(24,6)").alias("n"))


def rows_of(df):
    return Counter(map(tuple, df.drop("inv_month").collect()))


def report(df):
    return {r.inv_month: (r.lines_before, r.lines_after, r.changed) for r in df.collect()}


def test_only_changed_months_are_written(spark, scratch):
    old = table(spark, OLD)
    assert report(snapshots.update_snapshot(old, scratch)) == {m: (0, n, True) for m, n in (("2024-01", 3), ("2024-02", 1), ("2024-03", 2), ("2024-05", 1))}
    # January only changes its order, February a null's place, March which row is repeated; April is new and May is gone.
    new = table(spark, [OLD[2], OLD[0], OLD[1], ("2024-02-01", None, "x", 2), OLD[4], OLD[4], ("2024-04-01", "n", None, 6)])
    runs = {m: row.run_id for m, row in snapshots.current_months(spark, scratch).items()}
    assert report(snapshots.update_snapshot(new, scratch)) == {
        "2024-01": (3, 3, False), "2024-02": (1, 1, True), "2024-03": (2, 2, True), "2024-04": (0, 1, True), "2024-05": (1, 0, True)}
    assert rows_of(snapshots.read_snapshot(spark, scratch, new.schema)) == rows_of(new)
    months = snapshots.current_months(spark, scratch)
    assert [m for m in runs if m in months and months[m].run_id == runs[m]] == ["2024-01"]
    assert not any(changed for _, _, changed in report(snapshots.update_snapshot(new, scratch)).values())
    assert {m: row.run_id for m, row in snapshots.current_months(spark, scratch).items()} == {m: row.run_id for m, row in months.items()}


def test_a_stopped_update_leaves_the_table(spark, scratch, monkeypatch):
    old = table(spark, OLD)
    snapshots.write_snapshot(old, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            snapshots.update_snapshot(old.where("a = 'x'"), scratch)
    assert rows_of(snapshots.read_snapshot(spark, scratch, old.schema)) == rows_of(old)


def test_empty_tables(spark, scratch):
    old = table(spark, OLD)
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, scratch, old.schema)
    snapshots.update_snapshot(old, scratch)
    assert report(snapshots.update_snapshot(old.limit(0), scratch))["2024-01"] == (3, 0, True)
    assert snapshots.read_snapshot(spark, scratch, old.schema).count() == 0


def test_refresh_gives_the_same_table_as_a_full_one(spark, sf0001, scratch):
    lines = prepared(spark, sf0001)
    snapshots.write_snapshot(lines.where("inv_date < '2025-06-15'"), scratch)
    changed = {m for m, (_, _, c) in report(preparation.refresh_changed_months(spark, sf0001, scratch)).items() if c}
    assert min(changed) == "2025-06" and rows_of(snapshots.read_snapshot(spark, scratch, lines.schema)) == rows_of(lines)


def test_latest_day_reads_one_month(spark, sf0001, scratch):
    jobs = [dashboard.default_dashboard_view_job, dashboard.latest_day_kpi_snapshot_job, dashboard.filter_latest_day_job,
            lambda s, d: dashboard.volume_comparison_job(s, d, end=None)]
    want = [rows_of(job(spark, sf0001)) for job in jobs]
    preparation.refresh_prepared_snapshot(spark, sf0001, table_root=scratch)
    use_snapshot(spark, sf0001, scratch)
    try:
        assert [rows_of(job(spark, sf0001)) for job in jobs] == want
        last = max(snapshots.current_months(spark, scratch))
        for within in (None, {"rgm": ["East"]}):
            plan = latest_day_lines(spark, sf0001, within)._jdf.queryExecution().executedPlan().toString()
            assert "(inv_month" in plan and f"= {last})" in plan
        assert latest_day_lines(spark, sf0001, {"rgm": ["no such region"]}).count() == 0
    finally:
        use_snapshot(spark, sf0001, None)
