"""Forecast of each distributor's tonnes for the next four weeks.

Most distributors buy in a few periods a year, so a mean overstates most
periods.  The forecast is one of the distributor's own 13 latest amounts, ranked
by size.  Which rank to take is learnt from earlier periods of all distributors,
apart for those that bought in none, one, two or more of the 13.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.measures import tonnes_of
from tallyspark.operators.aggregates import with_codes

PERIOD_DAYS = 28
PAST = 13
# Earlier periods that the ranks are learnt from.
LEARNT_FROM = 6


def period_tonnes(prepared: DataFrame) -> DataFrame:
    """Each distributor's ``tonnes`` in the latest periods, newest first; periods without lines are 0.

    Periods are counted back from the latest invoice date of any distributor.
    """
    coded = with_codes(prepared)
    age = F.floor(F.date_diff(coded.agg(F.max("inv_date")).scalar(), "inv_date") / PERIOD_DAYS)
    aged = coded.select("bp_code", "qty_kg", age.alias("_age"))
    sums = [F.sum(F.when(F.col("_age") == k, F.col("qty_kg"))).alias(f"_{k}") for k in range(PAST + LEARNT_FROM + 1)]
    return aged.groupBy("bp_code").agg(*sums).select("bp_code", F.array(*(tonnes_of(F.col(f"_{k}")) for k in range(len(sums)))).alias("tonnes"))


def _before(age: Column) -> Column:
    """The amounts of the 13 periods before the one of an age."""
    return F.slice("tonnes", age + 2, PAST)


def _active(past: Column) -> Column:
    return F.size(F.filter(past, lambda t: t != 0))


def best_ranks(tonnes: DataFrame, newest: int) -> Column:
    """Scalar: for each number of periods with sales, the rank whose amounts came nearest to those that followed.

    Learns from ``LEARNT_FROM`` periods, the youngest of age ``newest``.
    Nearest means the least sum of absolute differences.
    """
    age = F.explode(F.sequence(F.lit(newest), F.lit(newest + LEARNT_FROM - 1)))
    cases = tonnes.withColumn("_age", age).select(F.get("tonnes", F.col("_age")).alias("_next"), _before(F.col("_age")).alias("_past"))
    ranked = cases.select("_next", _active(F.col("_past")).alias("_active"), F.posexplode(F.sort_array("_past")).alias("_rank", "_amount"))
    errors = ranked.groupBy("_active", "_rank").agg(F.sum(F.round(F.abs(F.col("_next") - F.col("_amount")), 9).cast("decimal(28,9)")).alias("_error"))
    best = errors.groupBy("_active").agg(F.min_by("_rank", F.struct("_error", F.abs(F.col("_rank") - PAST // 2), "_rank")).alias("_rank"))
    return best.agg(F.map_from_entries(F.collect_list(F.struct("_active", "_rank")))).scalar()


def distributor_forecast(tonnes: DataFrame) -> DataFrame:
    """Forecasts of the latest period, made without it, and of the period to come.

    ``tonnes`` comes from ``period_tonnes``.  ``baseline_tonnes``, the mean of
    the 13 periods before the latest, is what a forecast has to beat.
    """
    def forecast(age: int) -> Column:
        past = _before(F.lit(age))
        rank = F.coalesce(F.try_element_at(best_ranks(tonnes, age + 1), _active(past)), F.lit(PAST // 2))
        return F.get(F.sort_array(past), rank)

    mean = F.aggregate(_before(F.lit(0)), F.lit(0.0), lambda total, t: total + t) / PAST
    return tonnes.select("bp_code", F.get("tonnes", F.lit(0)).alias("actual_tonnes"), mean.alias("baseline_tonnes"),
                         forecast(0).alias("predicted_tonnes"), forecast(-1).alias("next_tonnes"))
