"""Figures as a refresh of the extract showed them, beside the same figures after late postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.measures import tonnes_of


def postings_by_refresh(prepared: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Kilograms and new invoices of every invoice date that each refresh was the first to hold.

    ``refreshes`` has one row for each ``refreshed_at``.  A line belongs to the
    first refresh at or after its posting.  Lines that no refresh holds yet, or
    that have no posting time, are under null.  An invoice is new where its
    first line of that date is.

    Each refresh covers the days since the one before, so lines find theirs by
    day, in a table with a row or two for each day.
    """
    spans = refreshes.withColumn("_after", F.lag("refreshed_at").over(Window.orderBy("refreshed_at")))
    covered = F.sequence(F.to_date(F.coalesce("_after", "refreshed_at")), F.to_date("refreshed_at"))
    days = spans.withColumn("_day", F.explode(covered))
    first_day = refreshes.agg(F.to_date(F.min("refreshed_at"))).scalar()
    lines = prepared.select("inv_date", "inv_num", "qty_kg", "posted_at", F.greatest(F.to_date("posted_at"), first_day).alias("_posted"))
    held = ((F.col("_posted") == F.col("_day")) & (F.col("posted_at") <= F.col("refreshed_at"))
            & (F.col("_after").isNull() | (F.col("posted_at") > F.col("_after"))))
    invoices = lines.join(days, held, "left").groupBy("inv_date", "inv_num", "refreshed_at").agg(F.sum("qty_kg").alias("kg"))
    in_order = Window.partitionBy("inv_date", "inv_num").orderBy(F.col("refreshed_at").asc_nulls_last())
    new = (F.row_number().over(in_order) == 1) & F.col("inv_num").isNotNull()
    return invoices.withColumn("_new", new).groupBy("inv_date", "refreshed_at").agg(
        F.sum("kg").alias("kg"), F.count_if("_new").alias("invoices"))


def opening_figures_restated(postings: DataFrame, refreshes: DataFrame) -> DataFrame:
    """The latest day's figures at each refresh, and that day's figures by now.

    ``postings`` comes from ``postings_by_refresh`` and has far fewer rows than
    the lines.  Refreshes before the first line are left out.
    """
    newest = postings.groupBy("refreshed_at").agg(F.max("inv_date").alias("_newest"))
    shown = refreshes.join(newest, "refreshed_at", "left").select(
        F.col("refreshed_at").alias("_at"), F.max("_newest").over(Window.orderBy("refreshed_at")).alias("shown_date"))
    by_then = F.col("refreshed_at") <= F.col("_at")
    both = shown.join(postings, F.col("shown_date") == F.col("inv_date")).groupBy("_at", "shown_date").agg(
        tonnes_of(F.sum(F.when(by_then, F.col("kg")))).alias("shown_tonnes"), tonnes_of(F.sum("kg")).alias("final_tonnes"),
        F.sum(F.when(by_then, F.col("invoices")).otherwise(0)).alias("shown_invoices"), F.sum("invoices").alias("final_invoices"))
    return both.withColumnRenamed("_at", "refreshed_at")
