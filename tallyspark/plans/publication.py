"""The nightly run: who may see what, the prepared lines, and every user's opening screen and product report.

A publication is a folder of its own together with a commit of the prepared
snapshot.  Its record is written last, so readers keep the earlier publication,
and the lines it was made from, until the new one is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import access
from tallyspark.operators import aggregates as agg
from tallyspark.operators.prepare import quarantine_undated_lines
from tallyspark.plans.inputs import latest_stamp_text, raw_lines, written_once
from tallyspark.plans.preparation import refresh_changed_months
from tallyspark.plans.recipients import apply_entitlement_changes_job, latest_comparison, report_columns
from tallyspark.schema import PREPARED_SCHEMA, REPORT_LABELS
from tallyspark.session import job_folder
from tallyspark.sources import sinks, snapshots

RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("snapshot_run_id", T.StringType()),
])


def opening_figures(lines: DataFrame, users: DataFrame) -> DataFrame:
    """The headline KPIs of every user's latest day, with the tonnes of the day before and of the week.

    Users without lines have no date and zeros.
    """
    day = access.per_user_latest_day(lines, users, agg.kpi_snapshot, "inv_num", "bp_code", "product_category")
    week = access.per_user(access.summed(lines, "inv_date"), users, latest_comparison)
    every_user = users.select("username", "role").join(day, "username", "left").join(week, "username", "left")
    tonnes = ["total_tonnes", "total_value"], ["previous_tonnes", "week_tonnes"]
    filled = lambda names, zero: [F.coalesce(F.col(c), F.lit(zero)).alias(c) for c in names]
    return every_user.select("username", "role", "snapshot_date", *filled(tonnes[0], 0.0),
                             *(c.cast("bigint") for c in filled(["invoices", "distributors", "categories"], 0)), *filled(tonnes[1], 0.0))


def publish(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply entitlement changes, refresh the prepared snapshot and publish under ``root``; returns the figures.

    The new folder holds ``users``, ``rejected`` changes, ``undated`` lines, the
    ``figures``, and in ``reports`` one CSV for each user with lines.
    """
    run_id = snapshots.new_run()
    folder, lines_root = f"{root}/runs/{run_id}", f"{root}/prepared"
    users = apply_entitlement_changes_job(spark, data_dir, folder)
    quarantine_undated_lines(raw_lines(spark, data_dir)).write.parquet(f"{folder}/undated")
    refresh_changed_months(spark, data_dir, lines_root)
    snapshot_run = snapshots.current_commit(spark, lines_root).run_id
    lines = snapshots.read_snapshot(spark, lines_root, PREPARED_SCHEMA, snapshot_run)
    days = written_once(access.latest_days(lines), "latest_days")
    recent = written_once(access.lines_near_latest_day(lines, days, 6), "recent_lines")

    reports = access.per_user_latest_day(recent, users, lambda df, by: agg.grouped_report(df, agg.PRODUCT, by), *report_columns(agg.PRODUCT))
    order = [F.col("total_tonnes").desc(), F.col("product_category")]
    sinks.export_reports_by(reports.select("username", *agg.PRODUCT.columns), "username", f"{folder}/reports", order, REPORT_LABELS)
    figures = opening_figures(recent, users).withColumn("refreshed_text", latest_stamp_text(spark, data_dir))
    figures.write.parquet(f"{folder}/figures")
    _record(spark, root, run_id, snapshot_run)
    return spark.read.schema(figures.schema).parquet(f"{folder}/figures")


def _record(spark: SparkSession, root: str, run_id: str, snapshot_run: str) -> None:
    row = (run_id, dt.datetime.now(dt.timezone.utc), snapshot_run)
    spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/published")


def latest_publication(spark: SparkSession, root: str) -> Row | None:
    """The record of the newest complete publication, or None before the first."""
    try:
        records = spark.read.schema(RECORD_SCHEMA).json(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return records.orderBy(F.desc("published_at"), F.desc("run_id")).first()


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest publication: ``figures``, ``users``, ``rejected``, ``undated``, or the ``prepared`` lines."""
    record = latest_publication(spark, root)
    if record is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    if name == "prepared":
        return snapshots.read_snapshot(spark, f"{root}/prepared", PREPARED_SCHEMA, record.snapshot_run_id)
    return spark.read.parquet(f"{root}/runs/{record.run_id}/{name}")


def nightly_publication_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every current user's opening figures, published with their product reports."""
    return publish(spark, data_dir, root or job_folder(spark, "publication"))
