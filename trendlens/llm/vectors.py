"""What the embedding operators share: usable rows, random projections and cells of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task compares at most about so many vectors of one cell with as many others.
BLOCK_ROWS = 2048


def usable(embedding: str) -> Column:
    """True for vectors that have a direction: not null, not all zero, all components finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def projections(length: int, count: int, seed: int) -> np.ndarray:
    """Random directions with normally distributed components, the same in every task."""
    return np.random.default_rng([seed, length]).normal(size=(length, count))


def by_length(column: pa.Array) -> list[np.ndarray]:
    """Row numbers of the vectors of each length."""
    lengths = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    return [np.flatnonzero(lengths == n) for n in np.unique(lengths)]


def blocks_of(rows: DataFrame, name: str) -> DataFrame:
    """For each ``cell``, into how many blocks its rows are to be split."""
    return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))


def block(key: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")
