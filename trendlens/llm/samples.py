"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, keys: list[str], most: int) -> DataFrame:
    """About ``most`` rows of each class at most, chosen by a hash of ``keys``; smaller classes stay whole.

    Classes are counted first (one row each, as many as the classifier tells
    apart), and then each row is kept or not by itself, so nothing is shuffled
    and the same rows are chosen every time.  Rows without label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for name, count in counts:
        share = F.when(F.col(label) == F.lit(name), F.lit(most / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 31)) / float(1 << 31) < share)
