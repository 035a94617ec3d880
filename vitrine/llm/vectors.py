"""Embeddings on an integer grid, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries from here on count as not finite: their squares and products would not fit 64 bits.
LARGEST = 2.0**20


def usable(vector: Column) -> Column:
    """True if ``vector`` is not null and all its entries are numbers of a usable size."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)), F.lit(False))


def on_grid(table: DataFrame, column: str, scale: int, offset: int = 0) -> DataFrame:
    """Usable rows of ``table`` with ``grid``: ``floor(scale * c) + offset`` of every entry ``c``.

    Shorter vectors are filled up with zero entries to the length of the longest.
    """
    table = table.where(usable(F.col(column)))
    dims = table.agg(F.max(F.size(column))).first()[0] or 0
    whole = F.concat(F.col(column).cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(dims) - F.size(column)))
    return table.withColumn("grid", F.transform(whole, lambda c: F.floor(c * scale) + F.lit(offset)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
