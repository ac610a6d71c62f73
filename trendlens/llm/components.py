"""Connected components of a link table, by shuffles of its pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import checkpoint_root


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node that links lead to, for every linked node.

    ``links`` has two BIGINT columns, in any order and with repeats.  Each
    round lets every node point its larger neighbours, then its smaller ones,
    to the smallest node it knows (large-star and small-star).  Only pairs
    move, so a component may hold any share of all nodes; those that name the
    same node meet in one task.  Rounds are
    checkpointed: a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    pairs = pairs.checkpoint()
    before, now = None, _state(pairs)
    while now != before:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = small.unionByName(least.withColumnRenamed("least", "low")).distinct().checkpoint()
        before, now = now, _state(pairs)
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
