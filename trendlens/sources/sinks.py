"""Writers: Parquet tables, sorted headerless text reports, single-file CSV reports.

Reports replace earlier output at their location (Spark's overwrite mode).
Text reports are globally sorted (range-partitioned), so their part files,
read in name order, are in report order and no single task sorts everything.
A CSV report is one file by definition: its sorted partitions are
concatenated in order by a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions of a table that ``df`` has rows for; the files of all others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)


def write_sorted_text(df: DataFrame, line_col: str, order: Sequence[Column], path: str) -> None:
    """Write one text line per row, in ``order``, without a header."""
    df.orderBy(*order).select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def write_single_csv(df: DataFrame, record_col: str, header: str, keys: Sequence[str], path: str) -> None:
    """Write one file: ``header``, then each pre-rendered record ordered by ``keys`` (nulls first)."""
    body = df.select(F.lit(1).alias("_part"), *keys, F.col(record_col).alias("value"))
    head = df.sparkSession.range(1).select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit(header).alias("value"))
    order = [F.col("_part")] + [F.col(k).asc_nulls_first() for k in keys]
    head.unionByName(body).orderBy(*order).coalesce(1).select("value").write.mode("overwrite").text(path)
