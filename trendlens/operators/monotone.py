"""Least-squares repair of counters that should never fall.

Pooling neighbours gives the closest never-falling series: whenever a stretch
lies above the next one, both take their common mean.  The means stay fractions
of whole numbers until the end, so the result doesn't depend on rounding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def pooled(values: list[int]) -> list[float]:
    """The never-falling series with the least sum of squared differences from ``values``."""
    blocks: list[tuple[int, int]] = []  # sum and length of each stretch with one value
    for value in values:
        total, size = value, 1
        while blocks and blocks[-1][0] * size >= total * blocks[-1][1]:
            before, length = blocks.pop()
            total, size = total + before, size + length
        blocks.append((total, size))
    return [total / size for total, size in blocks for _ in range(size)]


@F.arrow_udf(ArrayType(DoubleType()))
def never_falling(series: pa.Array) -> pa.Array:
    """Repair each row's array of whole numbers; arrays that never fall only change their type."""
    values = series.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.array(series.value_lengths().fill_null(0), dtype=np.int64))
    starts = np.r_[0, ends[:-1]][: len(ends)]
    falls = np.flatnonzero(values[1:] < values[:-1]) + 1
    out = values.astype(np.float64)
    for row in np.unique(np.searchsorted(ends, np.setdiff1d(falls, starts), side="right")):
        out[starts[row] : ends[row]] = pooled(values[starts[row] : ends[row]].tolist())
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(out))
