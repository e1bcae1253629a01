"""Embedding vectors as whole numbers, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled components beyond this saturate, so that sums of their products fit a long.
LARGEST = 1 << 26


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector has no null, NaN or infinite component, each component x as ``floor(scale * x)``."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))

    def component(x: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
        return scaled.cast("int")

    return rows.where(F.col(vector).isNotNull() & finite).withColumn(vector, F.transform(vector, component))


def longest(rows: DataFrame, vector: str) -> int:
    """Number of components of the longest vector; 0 for an empty table."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of ``width`` columns; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return exact(out)


def exact(values: np.ndarray) -> np.ndarray:
    """Doubles if they hold every sum of products exactly (they multiply much faster), else integers."""
    top = int(np.abs(values).max(initial=0))
    return values.astype(float) if 4 * top * top * values.shape[-1] < 1 << 53 else values
