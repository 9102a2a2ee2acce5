"""Vector utilities shared by the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components. The result is never null."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (all_finite & F.exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def to_vector_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
