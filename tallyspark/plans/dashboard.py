"""Dashboard jobs for one viewer: filters, KPIs, reports, pivots and labels.

Parameters default to example selections; pass others to answer other
questions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import formatting as fmt
from tallyspark.functions.measures import tonnes_of, value_of
from tallyspark.operators import aggregates as agg
from tallyspark.operators import checks, filters, render
from tallyspark.plans.inputs import latest_date, latest_day_lines, latest_stamp_text, line_rows, prepared, with_periods, written_once
from tallyspark.schema import COMMON_VIEWS, ROLE_SCOPE_COLUMN, ROLE_VIEWS
from tallyspark.sources.tables import read_table

# --- Filters -------------------------------------------------------------------


def scope_single_job(spark: SparkSession, data_dir: str, role: str = "RGM", grant: str = "South") -> DataFrame:
    """Lines of one RGM (or SO) territory."""
    lines = prepared(spark, data_dir, within={ROLE_SCOPE_COLUMN[role]: [grant]})
    return line_rows(filters.scope_single(lines, role, grant))


def scope_multi_job(spark: SparkSession, data_dir: str, role: str = "ASM",
                    grants: Sequence[str] = ("East-D1-A1", "East-D1-A2", "North-D2-A3")) -> DataFrame:
    """Lines of several granted DSM or ASM territories."""
    lines = prepared(spark, data_dir, within={ROLE_SCOPE_COLUMN[role]: list(grants)})
    return line_rows(filters.scope_multi(lines, role, list(grants)))


def cascade_filter_job(spark: SparkSession, data_dir: str, selections: dict | None = None) -> DataFrame:
    """Lines passing the dashboard's cascading selections (admin scope)."""
    selections = selections if selections is not None else {
        "rgm": ["North", "West"], "dsm": [], "asm": [], "customer_class": ["GT", "MT"], "so": [],
        "jc_period": ["1", "2", "3"],
    }
    pushable = {c: v for c, v in selections.items() if c in filters.RAW_SELECTABLE and v}
    return line_rows(filters.cascade_filter(prepared(spark, data_dir, within=pushable), selections))


def filter_date_range_job(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 3, 1),
                          end: dt.date = dt.date(2025, 3, 31)) -> DataFrame:
    """Lines dated within an inclusive range."""
    return line_rows(filters.filter_date_range(prepared(spark, data_dir), start, end))


def filter_latest_day_job(spark: SparkSession, data_dir: str, rgm: str = "East") -> DataFrame:
    """Lines on the latest date of one region's lines."""
    return line_rows(filters.scope_single(latest_day_lines(spark, data_dir, within={"rgm": [rgm]}), "RGM", rgm))


def filter_categories_job(spark: SparkSession, data_dir: str,
                          categories: Sequence[str] | None = ("Staples", "Fabric Care", "Unknown")) -> DataFrame:
    """Lines of chosen product categories."""
    return line_rows(filters.filter_categories(prepared(spark, data_dir), None if categories is None else list(categories)))


def detail_rows_job(spark: SparkSession, data_dir: str, role: str = "DSM",
                    grants: Sequence[str] = ("North-D1", "North-D2")) -> DataFrame:
    """The 'Whole Data' view of a user: every line in scope, all columns."""
    lines = prepared(spark, data_dir, within={ROLE_SCOPE_COLUMN[role]: list(grants)})
    return line_rows(filters.scope_for_role(lines, role, list(grants)))


def date_bounds_job(spark: SparkSession, data_dir: str, rgm: str = "Central") -> DataFrame:
    """Earliest and latest date of one region's lines."""
    return agg.date_bounds(filters.scope_single(prepared(spark, data_dir, within={"rgm": [rgm]}), "RGM", rgm))


# --- KPIs and comparisons --------------------------------------------------------


def kpi_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs over all prepared lines."""
    return agg.kpi_snapshot(prepared(spark, data_dir))


def latest_day_kpi_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs on the latest invoice date."""
    return agg.kpi_snapshot(latest_day_lines(spark, data_dir), by=["inv_date"]).withColumnRenamed("inv_date", "snapshot_date")


def daily_kpi_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs for every invoice date."""
    return agg.daily_kpi_history(prepared(spark, data_dir))


# HLL sketch size: 2^14 buckets, about 0.8% standard error, at most ~16 KB per group.
SKETCH_LG_K = 14


def approx_distinct(col: str) -> Column:
    """Approximate distinct count from a DataSketches HLL sketch.

    Small sets are counted almost exactly (the sketch keeps individual hashes
    until it fills up); large ones within about 0.8% standard error.  The
    sketches are mergeable, so partial results combine across partitions.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_kpi_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs with approximate distinct counts."""
    df = prepared(spark, data_dir)
    return df.agg(
        tonnes_of(F.sum("qty_kg")).alias("total_tonnes"),
        value_of(F.sum("net_value")).alias("total_value"),
        approx_distinct("inv_num").alias("approx_invoices"),
        approx_distinct("bp_code").alias("approx_distributors"),
        approx_distinct("product_category").alias("approx_categories"),
    )


def approx_daily_distributors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distributors and invoices billed per day."""
    return prepared(spark, data_dir).groupBy("inv_date").agg(
        approx_distinct("bp_code").alias("approx_distributors"),
        approx_distinct("inv_num").alias("approx_invoices"),
    )


def volume_comparison_job(spark: SparkSession, data_dir: str, start: dt.date | None = dt.date(2025, 11, 1),
                          end: dt.date | None = dt.date(2025, 11, 20)) -> DataFrame:
    """Tonnes on the range end, the day before and the week ending on it.

    The comparison reads the selected lines, not the windowed ones, so the
    range start plays no part; without an end the latest date is the anchor.
    """
    anchor = end or latest_date(spark, data_dir)
    week = filters.filter_date_range(prepared(spark, data_dir), anchor - dt.timedelta(days=6) if anchor else None, anchor)
    return agg.volume_comparison(week, anchor=anchor)


def daily_volume_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume comparison for every anchor date."""
    return agg.daily_volume_comparison(prepared(spark, data_dir))


# --- Grouped reports ------------------------------------------------------------


def product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.product_performance(prepared(spark, data_dir))


def distributor_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.distributor_performance(prepared(spark, data_dir))


def dsm_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.dsm_performance(prepared(spark, data_dir))


def asm_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.asm_performance(prepared(spark, data_dir))


def so_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.so_performance(prepared(spark, data_dir))


def period_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.period_trend(with_periods(spark, data_dir))


def period_trend_for_categories_job(spark: SparkSession, data_dir: str,
                                    start: dt.date = dt.date(2025, 4, 1), end: dt.date = dt.date(2026, 3, 31),
                                    categories: Sequence[str] | None = ("Staples", "Edible Oil")) -> DataFrame:
    """The trend view for chosen categories within a date range."""
    df = filters.filter_date_range(with_periods(spark, data_dir), start, end)
    df = filters.filter_categories(df, None if categories is None else list(categories))
    return agg.period_trend(df)


def period_year_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manager's tonnes by period, beside those of the year before."""
    return agg.period_year_comparison(with_periods(spark, data_dir))


def assortment_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each distributor could be offered, as most of its officer's others buy it."""
    return agg.assortment_gaps(prepared(spark, data_dir))


def sku_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor's product groups in first-seen order, and how many."""
    return agg.sku_lists(agg.with_codes(prepared(spark, data_dir)), ["bp_code"])


def ranked_product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product report in display order with its position."""
    report = agg.product_performance(prepared(spark, data_dir))
    ranked = agg.rank_by_tonnes(report, ["product_category"], bounded=True)
    return ranked.select("display_rank", *agg.PRODUCT.columns)


def ranked_period_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributor trend totals in display order with their position."""
    trend = agg.period_trend(with_periods(spark, data_dir)).select("bp_name", "bp_code", "grand_total")
    ranked = agg.rank_by_tonnes(trend, ["bp_name", "bp_code"], bounded=False, measure="grand_total")
    return ranked.select("display_rank", "bp_name", "bp_code", "grand_total")


def _product_view(df: DataFrame) -> DataFrame:
    report = agg.rank_by_tonnes(agg.product_performance(df), ["product_category"], bounded=True)
    return report.select(*agg.PRODUCT.columns, "display_rank")


def default_dashboard_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin's opening view: product report on the latest invoice date."""
    return _product_view(latest_day_lines(spark, data_dir))


def region_product_slice(spark: SparkSession, data_dir: str, rgm: str = "North",
                         start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """For one region and date range: product categories by tonnes, with distributors billed."""
    lines = prepared(spark, data_dir, within={"rgm": [rgm]})
    df = filters.filter_date_range(filters.scope_single(lines, "RGM", rgm), start, end)
    return _product_view(df)


# --- Facets and checks ----------------------------------------------------------


def facet_values_job(spark: SparkSession, data_dir: str, selections: dict | None = None) -> DataFrame:
    """Options offered by each cascading filter under the given selections."""
    selections = selections if selections is not None else {"rgm": ["North"], "dsm": ["North-D1", "North-D2"]}
    return agg.facet_values(prepared(spark, data_dir), selections)


def grantable_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.grantable_values(prepared(spark, data_dir))


def hierarchy_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.hierarchy_conflicts(prepared(spark, data_dir))


def distributor_reassignments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.distributor_reassignments(prepared(spark, data_dir))


def report_reconciliation_job(spark: SparkSession, data_dir: str, fail_when_unbalanced: bool = True) -> DataFrame:
    """Reports against the headline KPIs; raises when any report is unbalanced."""
    lines = written_once(prepared(spark, data_dir), "reconciled_lines")
    result = written_once(checks.report_reconciliation(lines), "reconciliation")
    if fail_when_unbalanced:
        checks.assert_reconciled(result)
    return result


# --- Labels, formatting and digests ---------------------------------------------


def range_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captions for the date range of all prepared lines."""
    b = agg.date_bounds(prepared(spark, data_dir))
    lo, hi = F.col("min_date"), F.col("max_date")
    return b.select(
        fmt.range_text(lo, hi).alias("range_text"),
        fmt.header_text(lo, hi).alias("header_text"),
        fmt.short_day_label(hi).alias("end_short"),
        fmt.short_day_label(F.date_sub(hi, 1)).alias("previous_short"),
        fmt.short_day_label(F.date_sub(hi, 6)).alias("week_start_short"),
    )


def period_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtitle of the trend digest: the periods present, numeric ones first."""
    periods = agg.with_codes(prepared(spark, data_dir)).select("jc_period").distinct()
    numeric = F.col("jc_period").try_cast("bigint")
    ordered = periods.agg(
        F.sort_array(F.collect_list(F.struct(numeric.isNull().alias("_text"), numeric.alias("_n"), F.col("jc_period")))).alias("_p")
    )
    return ordered.select(
        F.concat(F.lit("JC Periods: "), F.array_join(F.transform("_p", lambda s: s["jc_period"]), ", ")).alias("label"),
        F.size("_p").cast("bigint").alias("n_periods"),
    )


def format_inr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = agg.product_performance(prepared(spark, data_dir))
    return report.select("product_category", "total_value", fmt.format_inr(F.col("total_value")).alias("value_text"))


def format_tonnes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = agg.dsm_performance(prepared(spark, data_dir))
    t = F.col("total_tonnes")
    return report.select("dsm", "total_tonnes", fmt.format_tonnes_table(t).alias("table_text"),
                         fmt.format_tonnes_headline(t).alias("headline_text"))


def format_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return render.format_report(agg.product_performance(prepared(spark, data_dir)))


def latest_refresh_stamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: its newest valid stamp and that stamp in Indian time."""
    runs = read_table(spark, data_dir, "extract_runs")
    per_file = runs.groupBy("file_path").agg(
        F.max(fmt.parse_stamp(F.col("mdtm"))).alias("last_modified"), F.count(F.lit(1)).cast("bigint").alias("runs")
    )
    return per_file.select("file_path", "last_modified", fmt.format_ist(F.col("last_modified")).alias("refreshed_text"), "runs")


def format_refresh_ist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "extract_runs")
    return runs.select("run_id", "mdtm", fmt.format_refresh_ist(F.col("mdtm")).alias("refreshed_text"))


def dsm_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DSM report over all lines as one chat message."""
    df = prepared(spark, data_dir)
    report = agg.dsm_performance(df)
    bounds = agg.date_bounds(df)
    subtitle = fmt.range_text(bounds.select("min_date").scalar(), bounds.select("max_date").scalar())
    shown = report.select(
        "dsm", "total_tonnes",
        fmt.format_inr(F.col("total_value")).alias("value_text"),
        fmt.format_tonnes_table(F.col("total_tonnes")).alias("tonnes_text"),
        "distributors_billed",
    )
    labels = {"dsm": "DSM", "value_text": "Total_Value", "tonnes_text": "Total_Tonnes",
              "distributors_billed": "Distributors_Billed"}
    return render.report_digest(
        shown, agg.DSM.title, subtitle, latest_stamp_text(spark, data_dir),
        ["dsm", "value_text", "tonnes_text", "distributors_billed"],
        [(-F.col("total_tonnes")), F.col("dsm")], labels=labels,
    )


def report_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsm_digest(spark, data_dir)


def share_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return render.share_links(dsm_digest(spark, data_dir)).select("message", "url")


# --- Data arrival --------------------------------------------------------------

LATE_POSTING_DAYS = 3


def posting_lag_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines are posted after their invoice date, per invoice month.

    Lag is whole days from the invoice date to the posting date (UTC).  The
    figures size the lateness an incremental job must accept: ``max_lag_days``
    bounds how far back a new extract can change a day's totals.
    """
    df = prepared(spark, data_dir).withColumn(
        "_lag", F.datediff(F.to_date("posted_at"), F.col("inv_date"))
    )
    late = F.col("_lag") >= LATE_POSTING_DAYS
    return df.groupBy(F.date_format("inv_date", "yyyy-MM").alias("inv_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        tonnes_of(F.sum(F.when(late, F.col("qty_kg")))).alias("late_tonnes"),
    )


# --- One viewer's dashboard -------------------------------------------------------

VIEW_REPORTS = {"Product": agg.PRODUCT, "Distributor": agg.DISTRIBUTOR, "DSM": agg.DSM, "ASM": agg.ASM, "SO": agg.SO}


def dashboard_window(
    lines: DataFrame,
    role: str | None,
    grants: Sequence[str] | str | None,
    selections: dict | None = None,
    use_dates: bool = True,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[DataFrame, DataFrame, Column | None]:
    """Scope, cascade and date window of one viewer: (selected, windowed, anchor).

    The window runs from ``start`` to ``end``; a missing end is the latest
    date among the selected lines and a missing start equals the end, so the
    default is that single latest day.  ``anchor`` is the window's end (the
    volume comparison's anchor) or None when dates are off.
    """
    scoped = filters.scope_for_role(lines, role, grants)
    selected = filters.cascade_filter(scoped, selections or {}, role=role if role in ROLE_VIEWS else None)
    if not use_dates:
        return selected, selected, None
    end_col = F.lit(end) if end is not None else selected.agg(F.max("inv_date")).scalar()
    start_col = F.lit(start) if start is not None else end_col
    windowed = selected.where(F.col("inv_date").between(start_col, end_col))
    return selected, windowed, end_col


def run_report(
    lines: DataFrame,
    role: str | None,
    grants: Sequence[str] | str | None,
    view: str = "Product",
    selections: dict | None = None,
    use_dates: bool = True,
    start: dt.date | None = None,
    end: dt.date | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """One viewer's chosen view over prepared lines, in display order.

    Raises ``AccessError`` when the role may not open the view or use a
    selected filter.  'Trend' also takes the category choice (None for all);
    'Whole Data' returns the windowed lines themselves.
    """
    allowed = ROLE_VIEWS.get(role, COMMON_VIEWS)
    if view not in allowed:
        raise filters.AccessError(f"role {role!r} cannot open the {view} view")
    _, windowed, _ = dashboard_window(lines, role, grants, selections, use_dates, start, end)
    if view == "Whole Data":
        return windowed.select(*[c for c in windowed.columns if c != "inv_month"])
    if view == "Trend":
        trend = agg.period_trend(filters.filter_categories(windowed, None if categories is None else list(categories)))
        return trend.orderBy(F.col("grand_total").desc(), *agg.TREND_KEYS)
    spec = VIEW_REPORTS[view]
    return agg.grouped_report(windowed, spec).orderBy(F.col("total_tonnes").desc(), *spec.keys)


def trend_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period pivot over all lines as numbered chat messages with share links.

    Rows are distributors by grand total, largest first (ties by name, then
    code); each row lists the tonnes of every period present; the subtitle
    lists those periods.
    """
    order = [F.col("grand_total").desc(), F.col("bp_name"), F.col("bp_code")]
    rows = agg.display_rank(render.trend_rows(with_periods(spark, data_dir)), order, bounded=False, rank_name="_rank")
    periods = F.col("_periods")
    digest = render.report_digest(
        rows.withColumn("message_no", render.message_number(F.col("_rank"))), agg.TREND_TITLE,
        F.concat(F.lit("JC Periods: "), F.array_join(periods, ", ")), latest_stamp_text(spark, data_dir), [],
        [F.col("_rank")], by=["message_no"], block=render.trend_block(periods),
    )
    return render.share_links(digest)
