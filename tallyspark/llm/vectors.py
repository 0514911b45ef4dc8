"""Embedding vectors as whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1024
#: Larger components would overflow 64-bit squared distances.
LARGEST = 1 << 16


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Turn every component x of a column of vectors into ``floor(1024 * x)``.

    Rows without a vector go, as do those with null, NaN or infinite
    components.  A component over ``LARGEST`` in size raises an error.
    """
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a component is larger than {LARGEST}")).cast("long")
    scaled = F.transform(column, lambda x: F.when(F.abs(x) <= LARGEST, F.floor(x.cast("double") * STEPS)).otherwise(too_large))
    return vectors.where(F.col(column).isNotNull() & finite).withColumn(column, scaled)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have one length as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
