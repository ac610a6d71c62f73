"""Quantiles of any date range from small stored summaries, without reading the feeds again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.plans.feeds import increments_with_continent
from trendlens.session import new_work_dir
from trendlens.sources.sinks import write_table

#: Size of a summary: about three times as many values at most.  Ranks are then off by 0.2 % of the values in nearly all cases.
SKETCH_SIZE = 3000


def store_increment_sketches(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write one summary (a KLL sketch) of the feeds' daily case increments per continent and day."""
    values = increments_with_continent(spark, data_dir)
    write_table(values.groupBy("continent", "report_date").agg(F.kll_sketch_agg_bigint("inc_total_cases", SKETCH_SIZE).alias("sketch")), path)


def range_quantiles(sketches: DataFrame, days: Sequence[int]) -> DataFrame:
    """``continent, last_date, days, n, p50, p90`` for the ranges of so many ``days`` that end on each stored date."""
    order = Window.partitionBy("continent").orderBy(F.unix_date("report_date"))
    merged = sketches.select("continent", F.col("report_date").alias("last_date"), *[
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(order.rangeBetween(1 - d, 0)).alias(f"of_{d}") for d in days])
    ranges = merged.select("continent", "last_date", F.explode(F.array(*[
        F.struct(F.lit(d).alias("days"), F.col(f"of_{d}").alias("sketch")) for d in days])).alias("r"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("r.sketch", F.lit(q))
    return ranges.select("continent", "last_date", "r.days", F.kll_sketch_get_n_bigint("r.sketch").alias("n"),
                         quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def stored_increment_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the summaries, and answer from them the 7, 28 and 91 days up to each date."""
    path = f"{out_dir or new_work_dir(spark, 'stored_increment_sketches')}/sketches"
    store_increment_sketches(spark, data_dir, path)
    return range_quantiles(spark.read.parquet(path), (7, 28, 91))
