"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype=np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding vectors shorter than `dim`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix
