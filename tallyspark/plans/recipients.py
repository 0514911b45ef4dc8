"""Per-recipient jobs: every user's report over their own territory in one job,
plus entitlement maintenance."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import formatting as fmt
from tallyspark.operators import access, render
from tallyspark.operators import aggregates as agg
from tallyspark.plans.inputs import entitlements, latest_stamp_text, line_rows, prepared, written_once
from tallyspark.schema import FACETS, HIERARCHY, ROLE_FACETS, ROLE_VIEWS
from tallyspark.session import job_folder
from tallyspark.sources.entitlements import invalid_grant_rows
from tallyspark.sources.tables import read_table

log = logging.getLogger(__name__)


def load_entitlements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with role and parsed grants.

    Accounts whose grant text is not valid JSON get null grants.  They are
    written to a table of their own, which the log names.
    """
    bad = invalid_grant_rows(read_table(spark, data_dir, "user_accounts"))
    if not bad.isEmpty():
        path = f"{job_folder(spark, 'invalid-grants')}/user_accounts"
        bad.write.parquet(path)
        log.warning("user accounts with grant text that is not valid JSON were written to %s", path)
    return entitlements(spark, data_dir)


def scope_by_entitlements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line paired with every user entitled to see it."""
    return access.scope_by_entitlements(line_rows(prepared(spark, data_dir)), entitlements(spark, data_dir))


def valid_grants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.valid_grants(entitlements(spark, data_dir), prepared(spark, data_dir))


def stale_grants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.stale_grants(entitlements(spark, data_dir), prepared(spark, data_dir))


def sales_hidden_by_spelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that users miss because a name differs from their grant in case or outer white space."""
    return access.sales_hidden_by_spelling(prepared(spark, data_dir), entitlements(spark, data_dir))


def apply_entitlement_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the queued changes; write the new snapshot and the rejected changes.

    The result is computed once and written; the returned table is read
    back from the written snapshot.
    """
    out_dir = out_dir or job_folder(spark, "entitlements")
    table, rejected = access.apply_entitlement_changes(
        entitlements(spark, data_dir), read_table(spark, data_dir, "entitlement_changes")
    )
    table.write.mode("errorifexists").parquet(f"{out_dir}/users")
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return spark.read.parquet(f"{out_dir}/users")


def entitlement_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, role and grants each user held from when to when."""
    judged = access.judged_changes(entitlements(spark, data_dir), read_table(spark, data_dir, "entitlement_changes"))
    return access.entitlement_states(judged).drop("current")


def _grouped_report_job(spark: SparkSession, data_dir: str, spec: agg.ReportSpec) -> DataFrame:
    sums = access.summed(prepared(spark, data_dir), *report_columns(spec))
    return access.per_user(sums, entitlements(spark, data_dir), lambda df, by: agg.grouped_report(df, spec, by))


def report_columns(spec: agg.ReportSpec) -> list[str]:
    """The columns that a grouped report groups by or counts."""
    return [*spec.keys, spec.distinct[1], *(["product_group"] if spec.sku else [])]


KPI_MEMBERS = {"invoices": "inv_num", "distributors": "bp_code", "categories": "product_category"}


def kpi_snapshot_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs per user over all dates; users with no lines get zeros."""
    lines, users = prepared(spark, data_dir), entitlements(spark, data_dir)
    totals = access.per_user(access.summed(lines), users, lambda df, by: df.groupBy(*by).agg(
        agg.tonnes_of(F.sum("qty_kg")).alias("total_tonnes"), agg.value_of(F.sum("net_value")).alias("total_value")))
    counts = access.per_user(access.member_bitmaps(lines, KPI_MEMBERS), users, lambda df, by: access.count_members(df, list(KPI_MEMBERS), by))
    joined = users.select("username").distinct().join(totals, "username", "left").join(counts, "username", "left")
    return joined.select(
        "username",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("total_tonnes", "total_value")],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in KPI_MEMBERS],
    )


def product_performance_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grouped_report_job(spark, data_dir, agg.PRODUCT)


def distributor_performance_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's distributor report.

    The report has nearly as many rows as there are sums of lines, so it is
    made once for each place in the hierarchy, and users get its rows.
    """
    parts = written_once(agg.report_parts(prepared(spark, data_dir), agg.DISTRIBUTOR, HIERARCHY), "distributor_parts")
    return access.per_user(parts, entitlements(spark, data_dir), lambda df, by: agg.merge_parts(df, agg.DISTRIBUTOR, by))


def so_performance_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grouped_report_job(spark, data_dir, agg.SO)


def latest_comparison(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: the volume comparison anchored on the group's own latest date."""
    daily = df.groupBy(*by, "inv_date").agg(F.sum("qty_kg").alias("_kg"))
    latest = daily.groupBy(*by).agg(F.max("inv_date").alias("anchor_date"))
    near = daily.join(latest, list(by)).where(
        F.col("inv_date").between(F.date_sub("anchor_date", 6), F.col("anchor_date"))
    )
    a = F.col("anchor_date")
    return near.groupBy(*by, "anchor_date").agg(
        agg.tonnes_of(F.sum(F.when(F.col("inv_date") == a, F.col("_kg")))).alias("anchor_tonnes"),
        agg.tonnes_of(F.sum(F.when(F.col("inv_date") == F.date_sub(a, 1), F.col("_kg")))).alias("previous_tonnes"),
        agg.tonnes_of(F.sum("_kg")).alias("week_tonnes"),
    )


def volume_comparison_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.per_user(access.summed(prepared(spark, data_dir), "inv_date"), entitlements(spark, data_dir), latest_comparison)


def facet_values_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter options each user is offered with nothing selected."""
    users = entitlements(spark, data_dir)
    values = access.per_user(access.summed(prepared(spark, data_dir), *FACETS), users, lambda df, by: agg.facet_values(df, by=by))
    offered_map = F.create_map(*[x for role, fs in ROLE_FACETS.items() for x in (F.lit(role), F.array(*map(F.lit, fs)))])
    offered = users.select("username", F.explode(offered_map[F.col("role")]).alias("facet"))
    return values.join(offered, ["username", "facet"], "left_semi").select(
        "username", "facet", "facet_value"
    )


def latest_day_reports(spark: SparkSession, data_dir: str, spec: agg.ReportSpec) -> DataFrame:
    """Every user's grouped report on the latest day of their territory, ``snapshot_date``."""
    return access.per_user_latest_day(prepared(spark, data_dir), entitlements(spark, data_dir),
                                      lambda df, by: agg.grouped_report(df, spec, by), *report_columns(spec))


def default_view_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's opening view: product report on their territory's latest day."""
    views = latest_day_reports(spark, data_dir, agg.PRODUCT)
    return views.select("username", "product_category", "snapshot_date", "total_value", "total_tonnes",
                        "distributors_billed", "sku")


def recipient_product_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's opening product report as a chat message and share link."""
    views = latest_day_reports(spark, data_dir, agg.PRODUCT)
    shown = views.select(
        "username", "snapshot_date", "product_category", "total_tonnes",
        fmt.format_inr(F.col("total_value")).alias("value_text"),
        fmt.format_tonnes_table(F.col("total_tonnes")).alias("tonnes_text"),
        "distributors_billed", "sku",
    )
    labels = {"product_category": "ProductCategory", "value_text": "Total_Value", "tonnes_text": "Total_Tonnes",
              "distributors_billed": "Distributors_Billed", "sku": "SKU"}
    digests = render.report_digest(
        shown, agg.PRODUCT.title,
        fmt.range_text(F.col("snapshot_date"), F.col("snapshot_date")),
        latest_stamp_text(spark, data_dir),
        ["product_category", "value_text", "tonnes_text", "distributors_billed", "sku"],
        [-F.col("total_tonnes"), F.col("product_category")],
        by=["username"], labels=labels,
    )
    return render.share_links(digests)


# The reports that users get of their territory, and the views that allow them.
TERRITORY_REPORTS = {"Distributor": agg.DISTRIBUTOR, "ASM": agg.ASM, "SO": agg.SO}


def territory_report_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Distributor, ASM and SO reports of every user's latest day as numbered chat messages with share links.

    Users only get the views that their role may open.
    """
    users, stamp = entitlements(spark, data_dir), latest_stamp_text(spark, data_dir)
    views = F.create_map(*[x for role, allowed in ROLE_VIEWS.items() for x in (F.lit(role), F.array(*map(F.lit, allowed)))])
    messages = []
    for view, spec in TERRITORY_REPORTS.items():
        allowed = users.where(F.array_contains(views[F.col("role")], view))

        def ranked(df: DataFrame, by: Sequence[str], spec: agg.ReportSpec = spec) -> DataFrame:
            order = [F.col("total_tonnes").desc(), *map(F.col, spec.keys)]
            return agg.rank_within(agg.grouped_report(df, spec, by), by, order, spec is not agg.DISTRIBUTOR, "_rank")

        report = access.per_user_latest_day(prepared(spark, data_dir), allowed, ranked, *report_columns(spec))
        if "total_cases" in report.columns:
            report = report.withColumn("total_cases", render.plain_quantity(F.col("total_cases")))
        day = F.col("snapshot_date")
        digests = render.report_digest(
            render.format_report(report.withColumn("message_no", render.message_number(F.col("_rank")))), spec.title,
            fmt.range_text(day, day), stamp, spec.columns, [F.col("_rank")], by=["username", "message_no"])
        messages.append(digests.withColumn("view_name", F.lit(view)))
    everything = reduce(DataFrame.unionByName, messages)
    return render.share_links(everything).select("username", "view_name", "message_no", "n_rows", "message", "url")
