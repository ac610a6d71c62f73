"""Top-k and ranking without gathering a group in one task.

* ``top_k`` is ``orderBy().limit(k)``: Spark keeps k rows per partition and
  merges them (TakeOrderedAndProject), so only k x partitions rows move.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a partial
  group limit before the shuffle, so a hot group ships at most k rows per map
  partition.
* ``global_rank`` numbers every row of a total order: a range-partitioned
  sort, a per-partition count, and offsets from the (small) count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` 1..n following ``order`` (which must be a total order).

    The sorted rows are checkpointed to the session's checkpoint folder so
    that the ids and the per-partition counts come from the same
    materialisation; that also cuts the lineage.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    ordered = ordered.withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    checkpoint_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a single-partition window over it is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    ranked = ordered.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
    return ranked.drop("_mid", "_part", "_local", "_offset")
