"""Validate, deduplicate and normalize embeddings for the similarity operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from cardsieve.functions.shipping import register_module_by_value
from cardsieve.runtime.workspace import staged

register_module_by_value(__name__)


class Vectors(NamedTuple):
    """A materialized table of ``count`` rows (vec_id, vector) with unique ids and vectors of the same ``dimension``."""

    rows: DataFrame
    count: int
    dimension: int

    def sample(self, size: int, seed: int) -> pa.ChunkedArray:
        """Return up to ``size`` vectors, selected and ordered by a seeded hash of their ids."""
        return (
            self.rows.orderBy(xxhash64(lit(seed), "vec_id"))
            .limit(size)
            .toArrow()["vector"]
        )


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> Vectors:
    """Return the valid rows of ``embeddings`` (vec_id, embedding), deduplicated by id.

    Drops rows with a null id, and vectors that are null, all zero, contain a null or non-finite component, or
    do not match ``dimension`` (default: the most common). For duplicate ids, the greatest vector is kept.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding") if is_float32 else col("embedding").cast("array<double>")
    rows = embeddings.select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    ).where(
        # NaN sorts above infinity. The NaN check also drops vectors with a null component, for which it returns null.
        "vec_id IS NOT NULL AND NOT array_contains(vector, float('nan')) "
        "AND greatest(array_max(vector), -array_min(vector)) NOT IN (0D, -0D, double('inf'))"
    )
    rows = staged(rows.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    sizes = (
        rows.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
    )
    dimension, count = (
        sizes if dimension is None else sizes.where(col("size") == dimension)
    ).first() or (0, 0)
    return Vectors(rows.where(F.size("vector") == dimension), count, dimension)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize non-zero vectors, rescaling them first to avoid overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
