"""Vector utilities shared by the two embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack non-null vectors as rows, truncated or zero-padded to ``width`` (default: longest)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    max_length = int(lengths.max(initial=0))
    matrix = np.zeros((len(vectors), max(max_length, width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix.astype(np.float64) / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
