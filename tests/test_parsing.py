"""Text values at the edge of what the extract's formats allow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions.parsing import parse_date_text


def test_nothing_may_follow_a_date(spark):
    texts = ["2025-04-07", "2025-4-7", "2025-04-07\n", "2025-04-07 ", "\n2025-04-07", "2025-02-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()] == [dt.date(2025, 4, 7)] * 2 + [None] * 4
