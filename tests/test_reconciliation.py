"""Jobs that use the prepared lines several times, and the failure of unbalanced reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import checks
from tallyspark.plans import dashboard
from tallyspark.sources.tables import DataError


def test_reports_reconcile_and_a_wrong_total_fails(spark, sf0001):
    found = dashboard.report_reconciliation_job(spark, sf0001)
    rows = found.collect()
    assert {r.report_name for r in rows} == {"product", "distributor", "dsm", "asm", "so", "trend"}
    assert all(r.balanced for r in rows)
    wrong = found.withColumn("balanced", F.col("report_name") != "asm")
    with pytest.raises(DataError, match="asm"):
        checks.assert_reconciled(wrong)
