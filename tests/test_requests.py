"""Saved requests answered in one job agree with answering each one alone."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.dashboard import run_report
from tallyspark.plans.inputs import entitlements, prepared
from tallyspark.plans.recipients import recipient_product_digests_job

SELECTIONS = {"rgm": "rgm_sel", "dsm": "dsm_sel", "asm": "asm_sel", "customer_class": "class_sel", "so": "so_sel",
              "jc_period": "jc_sel"}


def _one_at_a_time(spark, sf001, request, windows):
    user = entitlements(spark, sf001).where(F.col("username") == request.username).first()
    w = windows[request.request_id]
    selections = {facet: list(request[col] or []) for facet, col in SELECTIONS.items()}
    return run_report(prepared(spark, sf001), user.role, user.grants, request.view_name, selections,
                      use_dates=bool(request.use_dates), start=w.start_used, end=w.end_used,
                      categories=request.categories)


def _rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_recipient_digest_matches_own_view(spark, sf001):
    digests = recipient_product_digests_job(spark, sf001)
    user = entitlements(spark, sf001).where(F.col("role") == "ASM").orderBy("username").first()
    mine = digests.where(F.col("username") == user.username).first()
    lines = run_report(prepared(spark, sf001), "ASM", user.grants, "Product").collect()
    assert mine.n_rows == len(lines)
    blocks = mine.message.split("-" * 20 + "\n", 1)[1]
    names = [line.removeprefix("*ProductCategory:* ") for line in blocks.splitlines() if line.startswith("*ProductCategory:*")]
    assert names == [r.product_category for r in lines]
    assert mine.url.startswith("https://wa.me/?text=%2APerformance%20by%20Product%20Category%2A%0A_From%20")
