"""Embeddings as vectors of whole numbers, whose products and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Sums of products below this are exact in 64-bit floating point.
EXACT = 2.0**53


def whole_vectors(table: DataFrame, scale: int, vector: str = "embedding", keep: list[str | Column] | None = None) -> DataFrame:
    """(vec_id, *keep, vector): each component times `scale`, rounded down.

    Rows are left out if the id or the vector is null, or if any component is null or not finite.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & fine).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), *keep or [],
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def by_size(batch: pa.RecordBatch, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the batch, their vectors as rows) for the vectors of each size, `at_once` at most."""
    vectors = batch.column("vector")
    at, flat = vectors.offsets.to_numpy(), vectors.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(at)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        for i in range(0, len(own), at_once):
            part = own[i:i + at_once]
            yield part, flat[at[part][:, None] + np.arange(size)]
