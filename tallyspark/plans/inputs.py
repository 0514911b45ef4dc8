"""Loading the input tables of a data folder and preparing them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.formatting import format_ist, parse_stamp
from tallyspark.operators.aggregates import latest_day
from tallyspark.operators.filters import raw_selection
from tallyspark.operators.prepare import prepare_sales
from tallyspark.schema import PREPARED_COLUMNS, PREPARED_SCHEMA
from tallyspark.session import apply_conf, job_folder
from tallyspark.sources.snapshots import current_months, read_snapshot
from tallyspark.sources.entitlements import load_entitlements
from tallyspark.sources.tables import conform_schema, read_category_map, read_invoice_lines, read_table, table_path


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_invoice_lines(spark, table_path(data_dir, "invoice_lines"))


def category_map(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The category remap list of a data folder, or None when it cannot be used."""
    return read_category_map(spark, table_path(data_dir, "category_map"))


def use_snapshot(spark: SparkSession, data_dir: str, table_root: str | None) -> None:
    """Let this session's jobs over ``data_dir`` read the committed snapshot under ``table_root``.

    Jobs over other folders are not affected.  None goes back to the raw extract.
    """
    if table_root:
        spark.conf.set(_snapshot_setting(data_dir), table_root)
    else:
        spark.conf.unset(_snapshot_setting(data_dir))


def _snapshot_setting(data_dir: str) -> str:
    return f"tallyspark.snapshot.{data_dir.rstrip('/')}"


def with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared sales table for period reports, without the period column if the extract has none."""
    lines = prepared(spark, data_dir)
    if spark.conf.get(_snapshot_setting(data_dir), None):
        return lines
    has_periods = "jc_period" in conform_schema(read_table(spark, data_dir, "invoice_lines")).columns
    return lines if has_periods else lines.drop("jc_period")


def prepared(spark: SparkSession, data_dir: str, within: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The prepared sales table: the committed snapshot if one is configured.

    ``within`` optionally restricts the lines to chosen values of hierarchy
    or customer-class columns.  The restriction is applied where it reaches
    the Parquet scan: on the raw lines before preparation, or on the
    snapshot's filled columns.

    Reading the snapshot (partitioned by ``inv_month``, dimensions already
    filled) lets date filters prune whole months and dimension filters reach
    the Parquet scan.  The snapshot's extra ``inv_month`` column is kept so
    those filters can use it; jobs that return line rows project the
    prepared columns.  Without a snapshot the raw extract is prepared.
    """
    within = {c: list(v) for c, v in (within or {}).items()}
    root = spark.conf.get(_snapshot_setting(data_dir), None)
    if root:
        apply_conf(spark)
        snapshot = read_snapshot(spark, root, PREPARED_SCHEMA)
        for column, values in within.items():
            snapshot = snapshot.where(F.col(column).isin([v for v in values if v is not None]))
        return snapshot
    raw = raw_lines(spark, data_dir)
    for column, values in within.items():
        raw = raw.where(raw_selection(column, values))
    return prepare_sales(raw, category_map(spark, data_dir))


def latest_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The latest invoice date by the snapshot's commit; None without a snapshot or lines."""
    root = spark.conf.get(_snapshot_setting(data_dir), None)
    return max((m.last_date for m in current_months(spark, root).values()), default=None) if root else None


def latest_day_lines(spark: SparkSession, data_dir: str, within: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Prepared lines of the latest day that has any ``within`` the chosen values.

    A snapshot's commit names the latest day of the whole table.  With chosen
    values, its months are tried from the newest until one has such lines, so
    that the others are not read.
    """
    lines = prepared(spark, data_dir, within)
    last = latest_date(spark, data_dir)
    if last is None:
        return latest_day(lines)
    if not within:
        return lines.where((F.col("inv_month") == f"{last:%Y-%m}") & (F.col("inv_date") == F.lit(last)))
    for month in reversed(current_months(spark, spark.conf.get(_snapshot_setting(data_dir)))):
        part = lines.where(F.col("inv_month") == month)
        if not part.isEmpty():
            return latest_day(part)
    return lines


def written_once(df: DataFrame, job_name: str) -> DataFrame:
    """``df`` written to a new job folder and read back, for jobs that use it several times."""
    path = f"{job_folder(df.sparkSession, job_name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def line_rows(df: DataFrame) -> DataFrame:
    """Prepared line rows in the prepared column order (drops helper columns)."""
    return df.select(*PREPARED_COLUMNS)


def entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return load_entitlements(read_table(spark, data_dir, "user_accounts"))


def latest_stamp_text(spark: SparkSession, data_dir: str) -> Column:
    """Scalar: the newest valid extract stamp in Indian time (null if none)."""
    runs = read_table(spark, data_dir, "extract_runs")
    return runs.agg(format_ist(F.max(parse_stamp(F.col("mdtm"))))).scalar()


__all__ = ["raw_lines", "category_map", "prepared", "line_rows", "written_once", "entitlements", "latest_stamp_text", "use_snapshot",
           "latest_date", "latest_day_lines", "with_periods"]
