"""Data checks: hierarchy overlaps, reassigned distributors, category map
health and report reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.aggregates import (
    ASM, DISTRIBUTOR, DSM, PRODUCT, SO, grouped_report, kpi_snapshot, period_trend, with_codes,
)
from tallyspark.session import checkpoint_root
from tallyspark.sources.tables import DataError

# Each hierarchy member and the column holding its parent.
PARENTS = [("so", "asm"), ("asm", "dsm"), ("dsm", "rgm")]


def hierarchy_conflicts(df: DataFrame) -> DataFrame:
    """Hierarchy members that appear under two or more distinct parents.

    Lines are first reduced to distinct (level, member, parent) triples, so the
    per-member list only ever holds that member's parents.
    """
    entries = [
        F.struct(F.lit(m).alias("hierarchy_level"), F.col(m).alias("member_name"), F.col(p).alias("parent"))
        for m, p in PARENTS
    ]
    triples = df.select(F.explode(F.array(*entries)).alias("_t")).select("_t.*").distinct()
    grouped = triples.groupBy("hierarchy_level", "member_name").agg(
        F.count("parent").alias("parents"), F.sort_array(F.collect_list("parent")).alias("_parents")
    )
    return grouped.where(F.col("parents") >= 2).select(
        "hierarchy_level", "member_name", F.col("parents").cast("bigint"),
        F.array_join("_parents", ", ").alias("parent_list"),
    )


def distributor_reassignments(df: DataFrame) -> DataFrame:
    """Distributors billed under two or more sales officers."""
    per_so = with_codes(df).groupBy("bp_code", "so").agg(
        F.min("inv_date").alias("_first"), F.max("inv_date").alias("_last")
    )
    grouped = per_so.groupBy("bp_code").agg(
        F.count("so").alias("n_so"), F.sort_array(F.collect_list("so")).alias("_sos"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
    )
    return grouped.where(F.col("n_so") >= 2).select(
        "bp_code", F.col("n_so").cast("bigint"), F.array_join("_sos", ", ").alias("so_list"),
        "first_date", "last_date",
    )


def category_map_check(category_map: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per map key: row count, distinct targets, chaining and presence in the data."""
    m = category_map.select("product_category", "updated_category")
    per_key = m.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count_distinct("updated_category").alias("distinct_targets"),
    )
    keys = m.select(F.col("product_category").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    targets = m.select(F.col("product_category").alias("_src"), F.col("updated_category").alias("_t")).where(
        F.col("_t").isNotNull()
    )
    chained = (
        targets.join(keys, (targets["_t"] == keys["_k"]) & ~targets["_src"].eqNullSafe(keys["_k"]), "left_semi")
        .select(F.col("_src").alias("_chained_key"))
        .distinct()
    )
    in_data = raw_lines.select(F.col("product_category").alias("_d")).distinct().withColumn("_hit", F.lit(True))
    out = per_key.join(chained.withColumn("_chain", F.lit(True)),
                       per_key["product_category"].eqNullSafe(chained["_chained_key"]), "left")
    out = out.join(in_data, out["product_category"].eqNullSafe(in_data["_d"]), "left")
    return out.select(
        "product_category",
        F.col("map_rows").cast("bigint").alias("map_rows"),
        F.col("distinct_targets").cast("bigint").alias("distinct_targets"),
        F.coalesce(F.col("_chain"), F.lit(False)).alias("chained"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("in_data"),
    )


def _steps(category_map: DataFrame) -> DataFrame:
    """Per map key: its number of distinct non-null targets and the single one, if any."""
    return (
        category_map.where(F.col("updated_category").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count_distinct("updated_category").alias("_n"), F.min("updated_category").alias("_t"))
    )


def category_chain_resolution(category_map: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Follow one-hop remaps to their end for every map key.

    A key steps to t when its rows name exactly one distinct non-null target t
    and t differs from the key.  Walks advance one hop per round with a
    broadcast join against the step table; a walk stops when no step applies
    or when it would revisit a category (a cycle).  The number of rounds is
    bounded by the number of distinct keys; the step table is broadcast by
    the planner when small, as a category list is.
    """
    steps = _steps(category_map)
    step = steps.where((F.col("_n") == 1) & (F.col("_t") != F.col("product_category"))).select(
        F.col("product_category").alias("_from"), F.col("_t").alias("_to")
    )
    ambiguous = steps.where(F.col("_n") >= 2).select(
        F.col("product_category").alias("_amb"), F.lit(True).alias("_is_amb")
    )
    walks = (
        category_map.where(F.col("product_category").isNotNull())
        .select("product_category").distinct()
        .select("product_category", F.col("product_category").alias("_cur"), F.lit(0).alias("hops"),
                F.array("product_category").alias("_path"), F.lit(False).alias("is_cycle"),
                F.lit(False).alias("_done"))
    )
    limit = max_hops if max_hops is not None else steps.count() + 1
    for round_no in range(limit + 1):
        moved = walks.join(step, walks["_cur"] == step["_from"], "left")
        can_move = ~F.col("_done") & F.col("_to").isNotNull()
        revisit = can_move & F.array_contains("_path", F.col("_to"))
        walks = moved.select(
            "product_category",
            F.when(can_move & ~revisit, F.col("_to")).otherwise(F.col("_cur")).alias("_cur"),
            F.when(can_move, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"),
            F.when(can_move & ~revisit, F.array_append("_path", F.col("_to"))).otherwise(F.col("_path")).alias("_path"),
            (F.col("is_cycle") | revisit).alias("is_cycle"),
            (F.col("_done") | ~can_move | revisit).alias("_done"),
        )
        if round_no % 4 == 3:
            checkpoint_root(walks.sparkSession)
            walks = walks.checkpoint(eager=True)
        if walks.where(~F.col("_done")).limit(1).count() == 0:
            break
    out = walks.join(ambiguous, walks["_cur"] == ambiguous["_amb"], "left")
    return out.select(
        "product_category",
        F.when(F.col("is_cycle"), F.lit(None).cast("string")).otherwise(F.col("_cur")).alias("final_category"),
        F.col("hops").cast("int").alias("hops"),
        (~F.col("is_cycle") & F.coalesce(F.col("_is_amb"), F.lit(False))).alias("ambiguous"),
        F.col("is_cycle"),
    )


RECONCILED_REPORTS = [("product", PRODUCT), ("distributor", DISTRIBUTOR), ("dsm", DSM), ("asm", ASM), ("so", SO)]


def _agrees(a, b):
    diff = F.abs(a - b)
    return diff <= F.greatest(F.lit(1e-6), F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))


def report_reconciliation(df: DataFrame) -> DataFrame:
    """Check that each grouped report adds up to the headline KPIs.

    The distributor report and the trend leave out lines without a code, so
    their expected totals subtract those lines.  Expected figures are one-row
    scalar subqueries, so nothing is cross joined.
    """
    kpi = kpi_snapshot(df)
    no_code = kpi_snapshot(df.where(F.col("bp_code").isNull()))
    exp_t, exp_v = kpi.select("total_tonnes").scalar(), kpi.select("total_value").scalar()
    gap_t, gap_v = no_code.select("total_tonnes").scalar(), no_code.select("total_value").scalar()
    parts = []
    for name, spec in RECONCILED_REPORTS:
        rep = grouped_report(df, spec)
        coded = spec.needs_code
        parts.append(rep.agg(
            F.lit(name).alias("report_name"),
            F.coalesce(F.sum("total_tonnes"), F.lit(0.0)).alias("report_tonnes"),
            (exp_t - gap_t if coded else exp_t).alias("expected_tonnes"),
            F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("report_value"),
            (exp_v - gap_v if coded else exp_v).alias("expected_value"),
        ))
    trend = period_trend(df)
    parts.append(trend.agg(
        F.lit("trend").alias("report_name"),
        F.coalesce(F.sum("grand_total"), F.lit(0.0)).alias("report_tonnes"),
        (exp_t - gap_t).alias("expected_tonnes"),
        F.lit(None).cast("double").alias("report_value"),
        F.lit(None).cast("double").alias("expected_value"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    balanced = _agrees(F.col("report_tonnes"), F.col("expected_tonnes")) & (
        F.col("report_value").isNull() | _agrees(F.col("report_value"), F.col("expected_value"))
    )
    return out.withColumn("balanced", balanced)


def assert_reconciled(reconciliation: DataFrame) -> None:
    """Fail the run when any report does not add up."""
    bad = [r["report_name"] for r in reconciliation.where(~F.col("balanced")).select("report_name").collect()]
    if bad:
        raise DataError(f"reports do not reconcile with the headline KPIs: {', '.join(bad)}")


def repeated_lines(raw_lines: DataFrame) -> DataFrame:
    """Exact repeats in the raw extract: rows equal in every column, with their copy counts.

    A re-extracted line repeats its line number and all values, nulls included.
    The texts that are not returned are compared by their SHA-256, each with
    its length, so that the one shuffle moves a digest instead of whole rows.
    """
    shown = ["line_seq", "inv_date", "inv_num", "bp_code"]
    texts = [f.name for f in raw_lines.schema if isinstance(f.dataType, T.StringType) and f.name not in shown]
    encoded = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *encoded), 256)).alias("_texts")
    rows = raw_lines.select(*[c for c in raw_lines.columns if c not in texts], digest)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(
        "line_seq", F.col("inv_date").cast("string").alias("inv_date"), "inv_num", "bp_code",
        F.col("copies").cast("bigint").alias("copies"),
    )
