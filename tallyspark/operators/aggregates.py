"""Headline KPIs, grouped performance reports, period pivots and facets.

Every report takes an optional ``by`` list of extra grouping keys, so the same
code produces one user's report or every recipient's report in one job.
All aggregations are partial-then-final hash aggregates: a hot key (one
distributor holding a large share of lines) is combined on the map side and
never reaches one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.measures import tonnes_of, value_of
from tallyspark.schema import FACETS, HIERARCHY, PERIODS, ROLE_SCOPE_COLUMN, UNKNOWN
from tallyspark.session import checkpoint_root
from tallyspark.sources.tables import DataError


@dataclass(frozen=True)
class ReportSpec:
    """A grouped performance report described as data."""

    name: str
    title: str
    keys: tuple[str, ...]
    sums: tuple[tuple[str, str], ...]
    distinct: tuple[str, str]
    sku: bool = False
    needs_code: bool = False

    @property
    def columns(self) -> list[str]:
        out = [*self.keys, *(name for name, _ in self.sums), self.distinct[0]]
        return out + (["sku"] if self.sku else [])


_VALUE = ("total_value", "net_value")
_CASES = ("total_cases", "qty_cases")
_TONNES = ("total_tonnes", "qty_kg")

PRODUCT = ReportSpec(
    "product", "Performance by Product Category", ("product_category",), (_VALUE, _TONNES),
    ("distributors_billed", "bp_name"), sku=True,
)
DISTRIBUTOR = ReportSpec(
    "distributor", "Performance by Distributor", ("bp_code", "bp_name", "whs_code", "asm", "so"),
    (_VALUE, _CASES, _TONNES), ("products_category", "product_category"), sku=True, needs_code=True,
)
DSM = ReportSpec("dsm", "Performance by DSM", ("dsm",), (_VALUE, _TONNES), ("distributors_billed", "bp_code"))
ASM = ReportSpec("asm", "Performance by ASM", ("asm",), (_VALUE, _TONNES), ("distributors_billed", "bp_code"))
SO = ReportSpec("so", "Performance by SO", ("so", "asm"), (_VALUE, _TONNES), ("distributors_billed", "bp_code"))
REPORTS = {spec.name: spec for spec in (PRODUCT, DISTRIBUTOR, DSM, ASM, SO)}
TREND_TITLE = "Trend Wise Performance by Distributor"
TREND_KEYS = ("bp_name", "bp_code")
TREND_COLUMNS = [f"jc_{p}" for p in PERIODS] + ["jc_unknown"]


def _measure(name: str, decimal_sum: Column) -> Column:
    return (tonnes_of(decimal_sum) if name == "total_tonnes" else value_of(decimal_sum)).alias(name)


def with_codes(df: DataFrame) -> DataFrame:
    """Lines with a distributor code; the distributor report and pivot skip the rest."""
    return df.where(F.col("bp_code").isNotNull())


def _ordered_skus(firsts: DataFrame, keys: Sequence[str]) -> DataFrame:
    ordered = firsts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_first", "product_group"))).alias("_seen")
    )
    return ordered.select(
        *keys,
        F.array_join(F.transform("_seen", lambda s: s["product_group"]), ", ").alias("sku"),
        F.size("_seen").cast("bigint").alias("n_skus"),
    )


def sku_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's distinct product groups joined by ', ' in first-seen order.

    First seen means smallest ``line_seq``; ties are broken by the text.  Two
    aggregation levels: the first collapses lines to one row per (group,
    product group), so the second only collects the product catalogue of each
    group, which is bounded however many lines the group has.  Also returns
    ``n_skus``, the number of distinct product groups.
    """
    firsts = df.groupBy(*keys, "product_group").agg(F.min("line_seq").alias("_first"))
    return _ordered_skus(firsts, keys)


def grouped_report(df: DataFrame, spec: ReportSpec, by: Sequence[str] = ()) -> DataFrame:
    """Compute one of the five grouped reports over prepared lines.

    Sums are decimal and converted to doubles at the end; the distinct count
    skips nulls.  Reports with a SKU list are one linear chain over a single
    scan of the lines:

    1. lines -> (group, product group, distinct value) with partial sums and
       the first line number (map-side combined, so hot keys stay small);
    2. each (group, distinct value) pair is flagged once, on its first
       product group, so distinct counts become sums of flags;
    3. -> (group, product group) with sums, flags and first line number;
    4. -> group, collecting only that group's product catalogue in order.

    Every step after the first shuffles already-aggregated rows.
    """
    keys = [*by, *spec.keys]
    base = with_codes(df) if spec.needs_code else df
    out_name, distinct_col = spec.distinct
    if spec.sku:
        fine = base.groupBy(*keys, "product_group", distinct_col).agg(
            *[F.sum(src).alias(f"_sum_{name}") for name, src in spec.sums], F.min("line_seq").alias("_first")
        )
        first_of_pair = Window.partitionBy(*keys, distinct_col).orderBy("product_group")
        flagged = fine.withColumn(
            "_new", (F.row_number().over(first_of_pair) == 1) & F.col(distinct_col).isNotNull()
        )
        per_group = flagged.groupBy(*keys, "product_group").agg(
            *[F.sum(f"_sum_{name}").alias(f"_sum_{name}") for name, _ in spec.sums],
            F.count_if("_new").alias("_distinct"),
            F.min("_first").alias("_first"),
        )
        main = per_group.groupBy(*keys).agg(
            *[F.sum(f"_sum_{name}").alias(f"_sum_{name}") for name, _ in spec.sums],
            F.sum("_distinct").alias(out_name),
            F.sort_array(F.collect_list(F.struct("_first", "product_group"))).alias("_seen"),
        ).withColumn("sku", F.array_join(F.transform("_seen", lambda s: s["product_group"]), ", "))
    else:
        sums = [F.sum(src).alias(f"_sum_{name}") for name, src in spec.sums]
        main = base.groupBy(*keys).agg(*sums, F.count_distinct(distinct_col).alias(out_name))
    cols = [F.col(k) for k in keys]
    cols += [_measure(name, F.col(f"_sum_{name}")) for name, _ in spec.sums]
    cols.append(F.col(out_name).cast("bigint").alias(out_name))
    if spec.sku:
        cols.append(F.col("sku"))
    return main.select(*cols)


def report_parts(df: DataFrame, spec: ReportSpec, places: Sequence[str]) -> DataFrame:
    """The rows of a report with a SKU list for each of ``places``, in a form that ``merge_parts`` can add up.

    Each row holds its sums, its distinct values and its product groups with
    their first lines.  This is for reports whose distinct values are as few as
    products are, so that no row grows with the lines.
    """
    keys = list(dict.fromkeys([*places, *spec.keys]))
    sums = [name for name, _ in spec.sums]
    fine = (with_codes(df) if spec.needs_code else df).groupBy(*keys, "product_group", F.col(spec.distinct[1]).alias("_value")).agg(
        *[F.sum(src).alias(name) for name, src in spec.sums], F.min("line_seq").alias("_first"))
    return fine.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums], F.collect_set("_value").alias("_values"),
                                   F.collect_list(F.struct("_first", "product_group")).alias("_seen"))


def merge_parts(parts: DataFrame, spec: ReportSpec, by: Sequence[str] = ()) -> DataFrame:
    """The report over all places of ``parts``, as ``grouped_report`` gives it over their lines."""
    keys = [*by, *spec.keys]
    merged = parts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name, _ in spec.sums],
        F.array_distinct(F.flatten(F.collect_list("_values"))).alias("_values"), F.sort_array(F.flatten(F.collect_list("_seen"))).alias("_seen"))
    skus = F.array_distinct(F.transform("_seen", lambda s: s["product_group"]))
    return merged.select(*keys, *[_measure(name, F.col(name)) for name, _ in spec.sums],
                         F.size("_values").cast("bigint").alias(spec.distinct[0]), F.array_join(skus, ", ").alias("sku"))


def product_performance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return grouped_report(df, PRODUCT, by)


def distributor_performance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return grouped_report(df, DISTRIBUTOR, by)


def dsm_performance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return grouped_report(df, DSM, by)


def asm_performance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return grouped_report(df, ASM, by)


def so_performance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return grouped_report(df, SO, by)


def require_periods(df: DataFrame) -> None:
    """Refuse lines from a sales file without periods."""
    if "jc_period" not in df.columns:
        raise DataError("period reports need the column jc_period, which the sales file lacks")


def period_trend(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distributor tonnes by journey-cycle period as a wide table.

    One aggregation with a conditional sum per period (periods of different
    years merge); any period text outside 1..13 goes to ``jc_unknown``.
    ``grand_total`` is the decimal total of all periods, in tonnes.  Lines
    without a period column are refused.
    """
    require_periods(df)
    keys = [*by, *TREND_KEYS]
    period = F.col("jc_period")
    sums = [F.sum(F.when(period == F.lit(p), F.col("qty_kg"))).alias(f"_p{p}") for p in PERIODS]
    sums.append(F.sum(F.when(~period.isin(PERIODS), F.col("qty_kg"))).alias("_pu"))
    sums.append(F.sum("qty_kg").alias("_all"))
    agg = with_codes(df).groupBy(*keys).agg(*sums)
    return agg.select(
        *keys,
        *[tonnes_of(F.col(f"_p{p}")).alias(f"jc_{p}") for p in PERIODS],
        tonnes_of(F.col("_pu")).alias("jc_unknown"),
        tonnes_of(F.col("_all")).alias("grand_total"),
    )


def period_year_comparison(df: DataFrame) -> DataFrame:
    """Tonnes of every manager in each journey-cycle period, beside the same period a year earlier.

    Years begin in April, as the periods do.  A manager whose sales stopped
    keeps a row with 0 tonnes for the year after.  Lines are summed once by the
    whole hierarchy; each sum then counts for its year and, as the earlier
    figure, for the next.
    """
    require_periods(df)
    year = (F.year("inv_date") - (F.month("inv_date") < 4).cast("int")).alias("sales_year")
    sums = df.groupBy(*HIERARCHY, "jc_period", year).agg(F.sum("qty_kg").alias("_kg"))
    levels = F.array(*(F.struct(F.lit(c).alias("hierarchy_level"), F.col(c).alias("member_name")) for c in HIERARCHY))
    keys = ["hierarchy_level", "member_name", "jc_period", "sales_year"]
    members = sums.select("jc_period", "sales_year", "_kg", F.inline(levels)).groupBy(*keys).agg(F.sum("_kg").alias("_kg"))
    earlier = F.col("_later") == 1
    both = members.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("sales_year", F.col("sales_year") + F.col("_later"))
    compared = both.groupBy(*keys).agg(
        tonnes_of(F.sum(F.when(~earlier, F.col("_kg")))).alias("tonnes"),
        F.when(F.bool_or(earlier), tonnes_of(F.sum(F.when(earlier, F.col("_kg"))))).alias("prior_tonnes"))
    return compared.where(F.col("sales_year") <= df.agg(F.max(year)).scalar()).withColumn(
        "ratio", F.try_divide("tonnes", "prior_tonnes"))


def assortment_gaps(df: DataFrame) -> DataFrame:
    """Products that a distributor never bought but most of its officer's other distributors did.

    A distributor belongs to every sales officer on its lines, and buys a
    product whichever officer's line has it.  Only products that pass the
    majority are matched with the officer's distributors.
    """
    coded = with_codes(df)
    members = coded.where(F.col("so") != UNKNOWN).select("so", "bp_code").distinct()
    buys = coded.where(F.col("product_group") != UNKNOWN).select("bp_code", "product_group").distinct()
    buyers = members.join(buys, "bp_code").groupBy("so", "product_group").agg(F.count(F.lit(1)).alias("buyers"))
    others = members.groupBy("so").agg((F.count(F.lit(1)) - 1).alias("other_distributors"))
    common = buyers.join(others, "so").where(2 * F.col("buyers") > F.col("other_distributors"))
    return members.join(common, "so").join(buys, ["bp_code", "product_group"], "left_anti").select(
        "so", "bp_code", "product_group", "other_distributors", "buyers")


def kpi_columns() -> list[Column]:
    return [
        tonnes_of(F.sum("qty_kg")).alias("total_tonnes"),
        value_of(F.sum("net_value")).alias("total_value"),
        F.count_distinct("inv_num").cast("bigint").alias("invoices"),
        F.count_distinct("bp_code").cast("bigint").alias("distributors"),
        F.count_distinct("product_category").cast("bigint").alias("categories"),
    ]


def kpi_snapshot(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five headline KPIs; with no ``by`` keys, one row even for empty input."""
    if not by:
        return df.agg(*kpi_columns())
    return df.groupBy(*by).agg(*kpi_columns())


def daily_kpi_history(df: DataFrame) -> DataFrame:
    """The headline KPIs for every invoice date present."""
    return kpi_snapshot(df, by=["inv_date"])


def date_bounds(df: DataFrame) -> DataFrame:
    """Earliest and latest invoice date; both null for no rows."""
    return df.agg(F.min("inv_date").alias("min_date"), F.max("inv_date").alias("max_date"))


def latest_day(df: DataFrame) -> DataFrame:
    """Lines on the latest invoice date of ``df``, via a scalar subquery.

    The subquery runs first and its value becomes a filter that reaches the
    Parquet scan, so no join or shuffle of the lines is needed.
    """
    return df.where(F.col("inv_date") == df.agg(F.max("inv_date")).scalar())


def _comparison(df: DataFrame, anchor: Column) -> list[Column]:
    day = F.col("inv_date")
    kg = F.col("qty_kg")
    return [
        tonnes_of(F.sum(F.when(day == anchor, kg))).alias("anchor_tonnes"),
        tonnes_of(F.sum(F.when(day == F.date_sub(anchor, 1), kg))).alias("previous_tonnes"),
        tonnes_of(F.sum(F.when(day.between(F.date_sub(anchor, 6), anchor), kg))).alias("week_tonnes"),
    ]


def volume_comparison(df: DataFrame, anchor: dt.date | None = None) -> DataFrame:
    """Tonnes on the anchor day, the day before and the seven days ending on it.

    Without an anchor, the latest date in ``df`` is used.  Only the seven
    days are read, so date filters reach the scan.
    """
    if anchor is None:
        anchor_col = df.agg(F.max("inv_date")).scalar()
    else:
        anchor_col = F.lit(anchor)
    window = df.where(F.col("inv_date").between(F.date_sub(anchor_col, 6), anchor_col))
    return window.agg(*_comparison(window, anchor_col)).select(
        anchor_col.alias("anchor_date"), "anchor_tonnes", "previous_tonnes", "week_tonnes"
    )


def daily_volume_comparison(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The volume comparison for every anchor date present, in one aggregation.

    Lines are first summed per day.  Each day's total is then copied to the
    seven anchors whose trailing week contains it (offsets 0..6) and summed per
    anchor; offset 0 is the anchor day and offset 1 the day before.  Missing
    days simply contribute nothing.  Only anchors that are real dates are kept.
    """
    daily = df.groupBy(*by, "inv_date").agg(F.sum("qty_kg").alias("_kg"))
    spread = daily.select(
        *by, F.col("_kg"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"), F.col("inv_date")
    ).withColumn("anchor_date", F.date_add(F.col("inv_date"), F.col("_k")))
    per_anchor = spread.groupBy(*by, "anchor_date").agg(
        F.max(F.when(F.col("_k") == 0, F.lit(True))).alias("_present"),
        tonnes_of(F.sum(F.when(F.col("_k") == 0, F.col("_kg")))).alias("anchor_tonnes"),
        tonnes_of(F.sum(F.when(F.col("_k") == 1, F.col("_kg")))).alias("previous_tonnes"),
        tonnes_of(F.sum("_kg")).alias("week_tonnes"),
    )
    return per_anchor.where(F.col("_present")).select(
        *by, "anchor_date", "anchor_tonnes", "previous_tonnes", "week_tonnes"
    )


def facet_values(
    df: DataFrame,
    selections: Mapping[str, Sequence[str] | None] | None = None,
    facets: Sequence[str] = FACETS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Options of each cascading filter, given the selections before it.

    One scan: each facet's value is kept only where the rows pass every
    earlier non-empty selection, the facets are unpivoted, and one distinct
    gives the options.
    """
    selections = selections or {}
    condition: Column = F.lit(True)
    entries = []
    for facet in FACETS:
        if facet in facets:
            entries.append(F.struct(F.lit(facet).alias("facet"), F.when(condition, F.col(facet)).alias("facet_value")))
        chosen = [v for v in (selections.get(facet) or []) if v is not None]
        if chosen:
            condition = condition & F.col(facet).isin(chosen)
    exploded = df.select(*by, F.explode(F.array(*entries)).alias("_f"))
    return (
        exploded.select(*by, F.col("_f.facet").alias("facet"), F.col("_f.facet_value").alias("facet_value"))
        .where(F.col("facet_value").isNotNull())
        .distinct()
    )


def grantable_values(df: DataFrame) -> DataFrame:
    """Values an administrator can grant to each scoped role."""
    entries = [F.struct(F.lit(role).alias("role"), F.col(col).alias("grant_value")) for role, col in ROLE_SCOPE_COLUMN.items()]
    return (
        df.select(F.explode(F.array(*entries)).alias("_g"))
        .select("_g.role", "_g.grant_value")
        .where(F.col("grant_value").isNotNull())
        .distinct()
    )


def hierarchy_values(df: DataFrame) -> DataFrame:
    """Distinct (level, value) pairs of the four hierarchy columns."""
    entries = [F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in HIERARCHY]
    return df.select(F.explode(F.array(*entries)).alias("_h")).select("_h.level", "_h.value").distinct()


def display_rank(df: DataFrame, order: Sequence[Column], bounded: bool, rank_name: str = "display_rank") -> DataFrame:
    """Number rows 1..n in display order without gaps.

    ``bounded`` reports (one row per product category, say) are ranked with
    one ordered window.  Reports that grow with the data (one row per
    distributor) are sorted with a range-partitioned sort, written to the
    checkpoint folder so the numbering reads one fixed copy, counted per
    partition, and numbered as the partition's offset plus the row's position
    inside its partition; no step holds more than one partition.
    """
    if bounded:
        return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").count()
    offsets = sizes.select(
        "_pid", (F.sum("count").over(Window.orderBy("_pid")) - F.col("count")).alias("_offset")
    )
    inside = Window.partitionBy("_pid").orderBy(*order)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_name, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
        .drop("_pid", "_offset")
    )


def rank_by_tonnes(report: DataFrame, keys: Sequence[str], bounded: bool, measure: str = "total_tonnes") -> DataFrame:
    """Display order of a report: largest tonnes first, ties by the keys ascending."""
    return display_rank(report, [F.col(measure).desc(), *[F.col(k).asc() for k in keys]], bounded)


def rank_within(report: DataFrame, by: Sequence[str], order: Sequence[Column], bounded: bool, name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 1 in display order.

    With ``bounded`` groups one window does it.  Otherwise all rows are
    numbered as one report, group after group, and each group's first number
    is taken off.
    """
    if bounded:
        return report.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    ranked = display_rank(report, [*map(F.col, by), *order], bounded=False, rank_name=name)
    if not by:
        return ranked
    firsts = ranked.groupBy(*by).agg((F.min(name) - 1).alias("_before"))
    return ranked.join(firsts, list(by)).withColumn(name, F.col(name) - F.col("_before")).drop("_before")
