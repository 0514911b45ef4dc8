"""Whitening of embeddings from exact cross-products.

Vectors are turned into whole numbers.  The sums of all products of two
dimensions come from bit planes: one bit of one dimension, over many rows, is
packed into 64-bit words, and the ones that two planes share are counted.
Counts are weighted by the planes' places and added as whole numbers, so the
covariance is the same however the rows are spread over tasks.  Only its
eigenvectors are computed with rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import free_name, read_table, ship_package, stored
from tallyspark.llm.vectors import matrix, whole_vectors

SHIFT = 100_000
ROWS_AT_ONCE = 8192
#: Directions with a smaller share of the variance only hold rounding errors.
LEAST_SHARE = 1e-12
EXACT = T.DecimalType(38, 0)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with these ``sums``; unit ``directions`` as columns, with their variances, largest first."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over all rows of the products of every two columns, as Python integers."""
    low, rows = x.min(axis=0), len(x)
    above = x - low
    bits, columns = int(above.max()).bit_length(), x.shape[1]
    padded = np.zeros((-(-rows // 64) * 64, columns), dtype=np.int64)
    padded[:rows] = above
    by_column = np.ascontiguousarray(padded.T)
    planes = [np.packbits(((by_column >> bit) & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    by_place = np.zeros((2 * bits, columns, columns), dtype=np.int64)
    for i, plane in enumerate(planes):
        for j in range(i, bits):
            both = np.bitwise_count(plane[:, None, :] & planes[j][None, :, :]).sum(axis=2, dtype=np.int64)
            by_place[i + j] += both if i == j else both + both.T
    low, sums = low.astype(object), above.sum(axis=0).astype(object)
    shared = sum((counts.astype(object) << place for place, counts in enumerate(by_place)), np.zeros((columns, columns), dtype=object))
    return shared + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def fit(vectors: DataFrame, column: str) -> Whitening | None:
    """The whitening of a column of whole-number vectors of one length; None without rows.

    Each task adds up its rows, so what is shuffled depends on the number of tasks and dimensions only.
    """
    ship_package(vectors.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = matrix(batch.column(0))
            for at in range(0, len(x), ROWS_AT_ONCE):
                part = x[at : at + ROWS_AT_ONCE]
                total = total + cross_products(np.hstack([np.ones((len(part), 1), dtype=np.int64), part]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "total"])

    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("total", EXACT)])
    cells = vectors.select(column).mapInArrow(add_up, schema).groupBy("i", "j").agg(F.sum("total").cast(EXACT).alias("total")).collect()
    if not cells:
        return None
    size = max(c.i for c in cells) + 1
    products = np.zeros((size, size), dtype=object)
    for c in cells:
        products[c.i, c.j] = products[c.j, c.i] = int(c.total)
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > LEAST_SHARE * total]
    return Whitening(n, list(sums), directions[:, order], variances[order], total)


def transform(vectors: DataFrame, column: str, whitening: Whitening, components: int) -> DataFrame:
    """Add to every row its ``deviation`` and its ``whitened`` components.

    The deviation is the exact sum over dimensions of ``(n * x - sum)**2``.
    Underscores follow a new column's name if it is taken.
    """
    n, sums = whitening.n, whitening.sums
    names = [free_name(vectors, "deviation"), free_name(vectors, "whitened")]
    scaled = whitening.directions[:, :components] / np.sqrt(whitening.variances[:components])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(column))
            far = n * (int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) // n + 1)
            apart = (x if far * far * x.shape[1] < 1 << 62 else x.astype(object)) * n - np.array(sums, dtype=object if far >= 1 << 62 else np.int64)
            exact = pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            rows = pa.array(list((apart / n).astype(float) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, exact, rows], names=[*batch.schema.names, *names])

    fields = [T.StructField(names[0], EXACT), T.StructField(names[1], T.ArrayType(T.DoubleType()))]
    return vectors.mapInArrow(add, T.StructType([*vectors.schema.fields, *fields]))


def identity_error(rows: DataFrame, column: str, components: int) -> float:
    """How far the covariance of whitened rows is from the identity: the largest difference of any entry."""
    entries = [(i, j) for i in range(components) for j in range(i, components)]
    found = rows.agg(*(F.covar_pop(F.col(column)[i], F.col(column)[j]) for i, j in entries)).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(entries, found)), default=0.0)


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Each embedding's place along the main directions of all embeddings, scaled to unit variance.

    Vectors of another length than most are left out, and so are directions
    without variance: equal vectors give no rows.  ``deviation`` is null where
    it exceeds 64 bits.
    """
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    whole = stored(vectors.withColumn("embedding", F.transform("embedding", lambda x: x + SHIFT)), "embeddings")
    lengths = whole.groupBy(F.size("embedding").alias("length")).count().where("length > 0").orderBy(F.desc("count"), "length").first()
    whole = whole.where(F.size("embedding") == (lengths.length if lengths else 0))
    whitening = fit(whole, "embedding")
    kept = min(components, len(whitening.variances)) if whitening else 0
    if not kept:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = stored(transform(whole, "embedding", whitening, kept).drop("embedding"), "whitened")
    shares = F.array(*(F.lit(float(v / whitening.total_variance)) for v in whitening.variances[:kept]))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", shares[F.col("at")].alias("explained"), F.lit(identity_error(rows, "whitened", kept)).alias("identity_error"))
