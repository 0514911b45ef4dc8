"""Jobs that look back at figures shown earlier and ahead at coming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.formatting import parse_stamp
from tallyspark.operators import forecast, restated
from tallyspark.plans.inputs import prepared, written_once
from tallyspark.sources.tables import read_table


def opening_figures_restated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening day's tonnes and invoices as each refresh of the extract showed them, and as they are now."""
    lines = prepared(spark, data_dir)
    runs = read_table(spark, data_dir, "extract_runs").where("byte_size > 0")
    refreshes = runs.select(parse_stamp(F.col("mdtm")).alias("refreshed_at")).where("refreshed_at IS NOT NULL").distinct()
    postings = written_once(restated.postings_by_refresh(lines, refreshes), "postings_by_refresh")
    return restated.opening_figures_restated(postings, refreshes).select(
        "refreshed_at", "shown_date", "shown_tonnes", "final_tonnes", "shown_invoices", "final_invoices")


def distributor_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distributor's tonnes forecast for the next 28 days, and for the last 28 to prove it."""
    return forecast.distributor_forecast(written_once(forecast.period_tonnes(prepared(spark, data_dir)), "period_tonnes"))
