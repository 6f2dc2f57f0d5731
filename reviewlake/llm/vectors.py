"""Reading embedding columns: which vectors can be used, and their components as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """The rows with a vector of finite components, and the length of the vectors.

    Vectors of different lengths have no distance, so rows go whose vector is not as
    long as that of the smallest ``vec_id``.  Without usable rows the length is 0.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.filter(F.coalesce(finite, F.lit(False)))
    first = usable.select(F.size(vector).alias("size"), "vec_id").orderBy(F.asc_nulls_last("vec_id"), "size").first()
    size = first["size"] if first else 0
    return usable.filter(F.size(vector) == size), size


def whole_components(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as one row of doubles for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(vectors), size)
