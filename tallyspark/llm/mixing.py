"""Mix sources to target weights by entropy balancing.

Every source gets a target in words.  Among all ways to meet it, the mix whose
document rates stay closest to one (least relative entropy, with rates between
0 and a highest one) tilts them exponentially with document size.  The tilt of
each source is the root of its convex dual, found by Newton steps on the numbers
of documents of each size, which Spark counts.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import read_table, ship_package, stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that are rounded together.
ROUND_TOGETHER = 5_000
# Keys that each source is split into, so that a large source is not one task.
SPREAD = 64
# Equal rows that are written out from one array.
REPEAT_AT_ONCE = 10_000
MOST_STEPS, GAP = 400, 1e-6


def _source(column: str) -> Column:
    """A key that is never null and sorts as sources do by code point, null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(column).cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight.

    ``sizes`` has a row for each ``source`` with its ``source_size``.  Sources
    take the weights in turn, in their order.  No target exceeds ``most`` times
    its source's size; what it leaves goes to the other sources by weight.
    """
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(Window.orderBy("source")) - 1) % len(weights) + 1)
    # Sources in the order in which they would reach their limit, as the common
    # amount for each unit of weight rises.  The first that stays below it sets the amount.
    full = Window.orderBy("limit_at", "source")
    limited = F.coalesce(F.sum("most_words").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    ranked = (sizes.withColumn("weight", turn).withColumn("most_words", F.col("source_size") * F.lit(float(most)))
              .withColumn("limit_at", F.col("most_words") / F.col("weight"))
              .withColumn("amount", (F.sum("source_size").over(Window.partitionBy()) - limited) / open_weight))
    amount = F.min(F.when(F.col("amount") <= F.col("limit_at"), F.struct("limit_at", "source", "amount"))).over(Window.partitionBy())
    return ranked.select("source", "source_size", F.least("most_words", F.col("weight") * amount["amount"]).alias("target"))


def _rate(most: float) -> Column:
    """The rate of a document of ``size`` words under a source's ``tilt``; 1 without tilt."""
    return F.when(F.col("target") >= F.col("source_size") * most * (1 - 1e-12), F.lit(float(most))).otherwise(
        most / (1 + (most - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("scale"))))


def find_tilt(size: np.ndarray, n: np.ndarray, scale: float, target: float, most: float) -> float:
    """The tilt at which the rates of ``n`` documents of each ``size`` add up to the target.

    Steps may reach twice as far each time until the root lies between two
    tilts.  A Newton step that leaves this interval, or follows one that did not
    halve the gap, gives way to the interval's middle.  Raises an error if the
    gap stays.
    """
    tilt, low, high, reach, last = 0.0, None, None, 2.0, np.inf
    for _ in range(MOST_STEPS):
        with np.errstate(over="ignore"):
            rate = most / (1 + (most - 1) * np.exp(-tilt * size / scale))
        over = (n * size * rate).sum() - target
        gap = abs(over) / target
        if gap < GAP:
            return tilt
        low, high = (low, tilt) if over > 0 else (tilt, high)
        left, right = tilt - reach if low is None else low, tilt + reach if high is None else high
        following = tilt - over / max((n * size * rate * size / scale * (1 - rate / most)).sum(), 1e-99)
        if left < following < right and gap <= last / 2:
            tilt = following
        else:
            tilt = left if low is None else right if high is None else (left + right) / 2
        reach, last = 2 * reach, gap
    raise ArithmeticError(f"a source is still off its target by {gap:.2g} of it after {MOST_STEPS} steps")


def solve_tilts(counts: DataFrame, targets: DataFrame, most: float = 3.0) -> DataFrame:
    """Find each source's ``tilt`` so that the rates add up to its target.

    ``counts`` has ``n`` documents for each ``source`` and ``size``.  A source of
    w words has fewer than the root of 2 w sizes, so one task can take them all.
    """
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        size, n, first = group["size"].to_numpy(float), group["n"].to_numpy(float), group.iloc[0]
        scale = (n * size * size).sum() / (n * size).sum()
        full = first["target"] >= first["source_size"] * most * (1 - 1e-12)
        return pd.DataFrame({"source": [first["source"]], "tilt": [0.0 if full else find_tilt(size, n, scale, first["target"], most)], "scale": [scale]})

    sizes = counts.where("size > 0").join(targets, "source")
    return stored(sizes.groupBy("source").applyInPandas(solve, "source string, tilt double, scale double"), "tilts")


def _round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Round rates down or up, largest documents first, so that the words taken follow the words due."""
    group = group.sort_values(["weight", "doc_id"], ascending=[False, True], kind="stable")
    due, copies = 0.0, []
    for rate, weight in zip(group["rate"].tolist(), group["weight"].tolist()):
        whole = int(rate)
        due += (rate - whole) * weight
        more = rate > whole and due >= weight / 2
        due -= weight * more
        copies.append(whole + more)
    return group.assign(copies=copies).drop(columns=["weight", "rate", "part"])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row for each distinct id, source and size: ``source`` (a key,
    see ``_source``), ``doc_id``, ``size`` (words), ``n`` (rows with these
    values), ``copies`` (of each such row), ``source_size`` and ``target``.  Null texts have size
    0; documents without words are taken once and do not count.
    """
    ship_package(docs.sparkSession)
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), _source(source).alias("source"), _size(text).alias("size"))
                   .groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    counts = stored(sized.groupBy("source", "size").agg(F.sum("n").alias("n")), "sizes")
    targets = stored(source_targets(counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, most), "targets")
    tilts = solve_tilts(counts, targets, most).select("source", "tilt", "scale")
    parts = counts.groupBy("source").agg(F.ceil(F.sum("n") / ROUND_TOGETHER).alias("parts"))
    facts = targets.join(tilts, "source", "left").join(parts, "source").withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    number = F.xxhash64("doc_id", "size")
    rated = (sized.withColumn("split", F.pmod(number, F.lit(SPREAD)).cast("int")).join(facts, ["source", "split"])
             .select("source", "doc_id", "size", "n", "source_size", "target", (F.col("n") * F.col("size")).alias("weight"),
                     F.when(F.col("size") == 0, 1.0).otherwise(_rate(most)).alias("rate"), F.pmod(F.hash(number), "parts").alias("part")))
    return rated.groupBy("source", "part").applyInPandas(
        _round_copies, "source string, doc_id long, size long, n long, source_size long, target double, copies int")


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    mix = stored(mix_sources(docs, weights, most, doc_id, source, text), "mix")
    row = docs.select(F.struct(*docs.columns).alias("document"), _source(source).alias("mix_source"), _size(text).alias("mix_size"), F.col(doc_id).alias("mix_id"))
    same = (F.col("d.mix_source") == F.col("m.source")) & (F.col("d.mix_size") == F.col("m.size")) & F.col("d.mix_id").eqNullSafe(F.col("m.doc_id"))
    # The mix has a row for each document, so it is never broadcast.
    taken = row.alias("d").join(mix.where("copies > 0").hint("merge").alias("m"), same)
    return taken.select("document", F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("copy")).select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    mix = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    # One row for each document again, in two steps so that no array grows with the number of repeated rows.
    blocks = mix.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {REPEAT_AT_ONCE}"))))
    rows = F.least(F.lit(REPEAT_AT_ONCE), F.col("n") - F.col("block") * REPEAT_AT_ONCE).cast("int")
    return blocks.withColumn("row", F.explode(F.array_repeat(F.lit(True), rows))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
