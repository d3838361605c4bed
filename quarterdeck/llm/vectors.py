"""Shared embedding utilities: filtering, fixed-point quantization and matrix conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows whose vector contains only finite values."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_finite
    )


def quantize_embeddings(
    embeddings: DataFrame, scale: int, offset: int = 0
) -> DataFrame:
    """Keep finite vectors and map each element x to the integer ``floor(scale * x) + offset``."""
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale) + offset
    )
    return filter_finite_vectors(embeddings).withColumn("embedding", quantized)


def list_array_to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert an Arrow array of ``n_dims``-element lists to a float64 matrix, one row per list."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), n_dims)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``list_array_to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
