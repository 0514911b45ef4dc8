"""The distributor forecast against plain Python, and against the mean that it has to beat."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.forecast import distributor_forecast, period_tonnes
from tallyspark.plans.inputs import prepared
from tallyspark.plans.review import distributor_forecast_job


def plain_forecast(tonnes, age):
    past = lambda t, a: sorted(t[a + 1 : a + 14])
    active = lambda t, a: sum(x != 0 for x in past(t, a))
    errors = defaultdict(lambda: [0.0] * 13)
    for t in tonnes.values():
        for a in range(age + 1, age + 7):
            for rank, amount in enumerate(past(t, a)):
                errors[active(t, a)][rank] += abs(t[a] - amount)
    best = {n: min(range(13), key=lambda r: (round(e[r], 6), abs(r - 6), r)) for n, e in errors.items()}
    return {code: past(t, age)[best.get(active(t, age), 6)] for code, t in tonnes.items()}


def test_matches_plain_forecast(spark):
    draw = random.Random(4)
    tonnes = {f"B{i}": [draw.choice([0, 0, draw.randint(-2, 40)]) * 1.0 for _ in range(20)] for i in range(60)}
    tonnes |= {"new": [5.0] + [0.0] * 19, "regular": [7.0] * 20}
    rows = {r.bp_code: r for r in distributor_forecast(spark.createDataFrame(list(tonnes.items()), "bp_code string, tonnes array<double>")).collect()}
    assert {c: r.predicted_tonnes for c, r in rows.items()} == plain_forecast(tonnes, 0)
    assert {c: r.next_tonnes for c, r in rows.items()} == plain_forecast(tonnes, -1)
    assert all(r.baseline_tonnes == pytest.approx(sum(tonnes[c][1:14]) / 13) and r.actual_tonnes == tonnes[c][0] for c, r in rows.items())


def test_beats_the_mean(spark, sf001):
    rows = distributor_forecast_job(spark, sf001).collect()
    assert len(rows) >= 400
    error = lambda name: sum(abs(r[name] - r.actual_tonnes) for r in rows)
    assert error("predicted_tonnes") < error("baseline_tonnes")


def test_latest_period_is_not_used(spark, sf0001):
    lines = prepared(spark, sf0001)
    latest = F.col("inv_date") > F.date_sub(lines.where("bp_code IS NOT NULL").agg(F.max("inv_date")).scalar(), 28)
    other = lines.withColumn("qty_kg", F.when(latest, F.lit(123456)).otherwise(F.col("qty_kg")).cast("decimal(24,6)"))
    first, second = ({r.bp_code: r for r in distributor_forecast(period_tonnes(df)).collect()} for df in (lines, other))
    assert {c: r.predicted_tonnes for c, r in first.items()} == {c: r.predicted_tonnes for c, r in second.items()}
    assert any(first[c].actual_tonnes != second[c].actual_tonnes for c in first)


def test_no_lines(spark, sf0001):
    assert distributor_forecast(period_tonnes(prepared(spark, sf0001).limit(0))).count() == 0
