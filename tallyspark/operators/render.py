"""Display copies of reports and chat-ready digests.

Report rows are rendered to text blocks on the executors, then each message's
blocks are gathered in display order by one ordered aggregation.  A report that
grows with the data is cut into messages of ``LONG_MESSAGE_ROWS`` rows, each
with the full heading, so no message is too long to send or to gather.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.formatting import format_inr, format_tonnes_table, share_url
from tallyspark.schema import REPORT_LABELS

LONG_MESSAGE_ROWS = 25
RULE = "-" * 20
TONNE_COLUMNS = {"total_tonnes", "grand_total", "jc_unknown", *[f"jc_{p}" for p in range(1, 14)]}


def format_report(report: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Display copy: rupee text for value, tonne text for tonnes; counts and SKUs raw."""
    cols = []
    for name in report.columns:
        if name in keep:
            cols.append(F.col(name))
        elif name == "total_value":
            cols.append(format_inr(F.col(name)).alias(name))
        elif name in TONNE_COLUMNS:
            cols.append(format_tonnes_table(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return report.select(*cols)


def message_number(rank: Column) -> Column:
    """The message, from 1, that holds a report's row by its place in the display order."""
    return F.ceil(rank / LONG_MESSAGE_ROWS).cast("int")


def plain_quantity(number: Column) -> Column:
    """All digits of a quantity without grouping or exponent, with one decimal at least: ``12.0``."""
    return F.regexp_replace(number.cast("decimal(38,6)").cast("string"), r"(\.[0-9]+?)0+$", "$1")


def _row_block(columns: Sequence[str], labels: dict[str, str]) -> Column:
    lines = [F.concat(F.lit(f"*{labels.get(c, c)}:* "), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    return F.concat(F.lit("\n"), F.concat_ws("\n", *lines), F.lit("\n"))


def report_digest(
    report: DataFrame,
    title: str,
    subtitle: Column,
    refreshed: Column | None,
    shown: Sequence[str],
    order: Sequence[Column],
    by: Sequence[str] = (),
    labels: dict[str, str] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Render a report as one chat message per ``by`` group.

    ``report`` carries both the raw sort columns and the display columns in
    ``shown``.  ``order`` gives the display order (sort keys as columns, e.g.
    negated tonnes first).  ``subtitle`` and ``refreshed`` are column
    expressions evaluated per group (``refreshed`` null means no stamp line).
    ``block`` replaces the per-row text built from ``shown`` when a report's
    columns vary with the data (the period pivot).
    Returns (by..., message, n_rows, is_long).
    """
    labels = labels or REPORT_LABELS
    row_text = block if block is not None else _row_block(shown, labels)
    keyed = report.select(
        *by,
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row_text.alias("_block")).alias("_row"),
        subtitle.alias("_subtitle"),
        (refreshed if refreshed is not None else F.lit(None).cast("string")).alias("_stamp"),
    )
    agg = (keyed.groupBy(*by) if by else keyed.groupBy()).agg(
        F.sort_array(F.collect_list("_row")).alias("_rows"),
        F.first("_subtitle", ignorenulls=True).alias("_subtitle"),
        F.first("_stamp", ignorenulls=True).alias("_stamp"),
    )
    header = F.concat_ws(
        "\n",
        F.lit(f"*{title}*"),
        F.concat(F.lit("_"), F.col("_subtitle"), F.lit("_")),
        F.when(F.col("_stamp").isNotNull(), F.concat(F.lit("_Data Last Refreshed: "), F.col("_stamp"), F.lit("_"))),
        F.lit(RULE),
    )
    body = F.array_join(F.transform("_rows", lambda r: r["_block"]), "")
    n_rows = F.size("_rows").cast("bigint")
    return agg.select(
        *by,
        F.concat(header, body).alias("message"),
        n_rows.alias("n_rows"),
        (n_rows > LONG_MESSAGE_ROWS).alias("is_long"),
    )


def share_links(digests: DataFrame) -> DataFrame:
    """Append the chat share link of each message; nothing is sent."""
    return digests.withColumn("url", share_url(F.col("message")))


def trend_rows(lines: DataFrame) -> DataFrame:
    """Distributor rows of the period pivot, with the ordered list of periods present.

    Columns: bp_name, bp_code, ``_by_period`` (tonnes by period, at most one
    entry per period), grand_total and ``_periods``: the period labels
    present, numeric periods first in numeric order, then other text (a
    scalar subquery, the same on every row).
    """
    from tallyspark.functions.measures import tonnes_of
    from tallyspark.operators.aggregates import with_codes

    coded = with_codes(lines)
    per_period = coded.groupBy("bp_name", "bp_code", "jc_period").agg(F.sum("qty_kg").alias("_kg"))
    rows = per_period.groupBy("bp_name", "bp_code").agg(
        F.map_from_entries(F.collect_list(F.struct("jc_period", tonnes_of(F.col("_kg"))))).alias("_by_period"),
        tonnes_of(F.sum("_kg")).alias("grand_total"),
    )
    numeric = F.col("jc_period").try_cast("bigint")
    periods = coded.select("jc_period").distinct().agg(F.transform(
        F.sort_array(F.collect_list(F.struct(numeric.isNull().alias("_t"), numeric.alias("_n"), F.col("jc_period")))),
        lambda s: s["jc_period"],
    )).scalar()
    return rows.withColumn("_periods", periods)


def trend_block(periods: Column) -> Column:
    """Digest text of one pivot row: name, code, each period present, grand total."""
    head = F.concat_ws("\n", F.concat(F.lit("*BP Name:* "), F.col("bp_name")), F.concat(F.lit("*BP Code:* "), F.col("bp_code")))
    per_period = F.array_join(F.transform(periods, lambda p: F.concat(
        F.lit("*"), p, F.lit(":* "), format_tonnes_table(F.coalesce(F.element_at(F.col("_by_period"), p), F.lit(0.0)))
    )), "\n")
    total = F.concat(F.lit("*Grand Total:* "), format_tonnes_table(F.col("grand_total")))
    return F.concat(F.lit("\n"), F.concat_ws("\n", head, per_period, total), F.lit("\n"))
