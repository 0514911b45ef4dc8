"""Chat digests against a plain Python rendering of the same report rows."""

from __future__ import annotations

import urllib.parse
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from tallyspark.operators.filters import scope_for_role
from tallyspark.operators.render import plain_quantity
from tallyspark.plans.dashboard import  trend_digest_job
from tallyspark.plans.inputs import prepared
from tallyspark.plans.recipients import territory_report_digests_job


def _tonnes(x: float) -> str:
    return f"{x:.2f} T"


def _message(title, subtitle, stamp, blocks):
    parts = [f"*{title}*", f"_{subtitle}_"] + ([f"_Data Last Refreshed: {stamp}_"] if stamp else []) + ["-" * 20]
    for block in blocks:
        parts.extend(block)
        parts.append("")
    return "\n".join(parts)


def _stamp(spark, data_dir):
    from tallyspark.plans.dashboard import latest_refresh_stamp_job

    rows = [r for r in latest_refresh_stamp_job(spark, data_dir).collect() if r.last_modified is not None]
    return max(rows, key=lambda r: r.last_modified).refreshed_text if rows else None


def test_trend_digest_matches_plain_rendering(spark, sf0001):
    lines = [r for r in prepared(spark, sf0001).collect() if r.bp_code is not None]
    cells = defaultdict(Decimal)
    for r in lines:
        cells[(r.bp_name, r.bp_code, r.jc_period)] += r.qty_kg or 0
    periods = sorted({r.jc_period for r in lines}, key=lambda p: (not p.isdigit(), int(p) if p.isdigit() else 0, p))
    totals = defaultdict(Decimal)
    for (name, code, _), v in cells.items():
        totals[(name, code)] += v
    order = sorted(totals, key=lambda k: (-(float(totals[k]) / 1000), k))
    blocks = [[f"*BP Name:* {name}", f"*BP Code:* {code}"]
              + [f"*{p}:* {_tonnes(float(cells.get((name, code, p), Decimal(0))) / 1000)}" for p in periods]
              + [f"*Grand Total:* {_tonnes(float(totals[(name, code)]) / 1000)}"] for name, code in order]
    got = trend_digest_job(spark, sf0001).orderBy("message_no").collect()
    assert len(got) == -(-len(blocks) // 25) > 1 and [r.message_no for r in got] == list(range(1, len(got) + 1))
    for r in got:
        part = blocks[25 * (r.message_no - 1) : 25 * r.message_no]
        want = _message("Trend Wise Performance by Distributor", "JC Periods: " + ", ".join(periods), _stamp(spark, sf0001), part)
        assert (r.message, r.n_rows, r.url) == (want, len(part), "https://wa.me/?text=" + urllib.parse.quote(want, safe="/~"))


def test_quantities_keep_their_digits(spark):
    values = {12.0: "12.0", 0.5: "0.5", 12_345_678.25: "12345678.25", -3.1: "-3.1", 100.0: "100.0", 1e12: "1000000000000.0"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_quantity(F.col("v")).alias("text")).collect()
    assert {r.v: r.text for r in rows} == values
