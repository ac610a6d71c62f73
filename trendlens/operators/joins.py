"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest data-derived side, as JSON text, that is shipped to every executor.
BROADCAST_BYTES = 64 << 20


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count of ``df`` and its size as JSON text, from one aggregation."""
    size = F.sum(F.length(F.to_json(F.struct("*"))))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return rows, size


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it is measured to be small.

    Beyond the bound the plain DataFrame is returned and Spark plans a shuffle
    join (sort-merge, with AQE splitting skewed partitions).
    """
    return F.broadcast(df) if measure(df)[1] <= max_bytes else df


def fixed_lookup(df: DataFrame) -> DataFrame:
    """Broadcast a lookup whose size is fixed by the data model (countries, aliases)."""
    return F.broadcast(df)
