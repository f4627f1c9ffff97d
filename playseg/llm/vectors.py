"""Embeddings as vectors of integers, on which distances and inner products are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components stay below this, so that 64-bit floats hold the sums of a thousand products exactly.
_LIMIT = 1 << 20


def integer_vectors(rows: DataFrame, scale: int, size: int | None = None) -> DataFrame:
    """vec_id and vector: floor(scale * x) for each component x of ``embedding``.

    Rows whose embedding is null, has null or non-finite components, or hasn't ``size`` components are
    left out.  Scaled components of 1,048,576 or more are an error.
    """
    embedding = F.col("embedding")

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < math.inf, F.lit(False))

    usable = F.forall(embedding, finite)
    if size is not None:
        usable &= F.size(embedding) == size

    def whole(x: Column) -> Column:
        # The optimiser may move this ahead of the filter, so rows that it drops must not raise the error.
        y = F.floor(scale * x.cast("double"))
        too_large = F.raise_error(F.lit("A vector's component is too large"))
        return F.when(F.abs(y) < _LIMIT, y).when(finite(x), too_large)

    return rows.where(usable).select("vec_id", F.transform(embedding, whole).alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    found = np.zeros((len(sizes), sizes.max(initial=0)))
    row = np.repeat(np.arange(len(sizes)), sizes)
    found[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return found
