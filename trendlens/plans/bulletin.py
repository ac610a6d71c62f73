"""The weekly situation report of each country, published anew only where its figures have changed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import iso_week, iso_year, week_start
from trendlens.plans.feeds import increments
from trendlens.plans.incremental import DEFAULT_CUTOFF
from trendlens.session import new_work_dir
from trendlens.sources import feeds as S
from trendlens.sources.sinks import replace_partitions, write_table
from trendlens.sources.tables import report_lines

FIGURES = ["new_cases", "new_deaths", "new_swabs", "positivity", "change"]
BULLETIN = ("country STRING, new_cases BIGINT, new_deaths BIGINT, new_swabs BIGINT, positivity DOUBLE, change BIGINT, "
            "revised BOOLEAN, monday DATE")


def weekly_figures(daily: DataFrame) -> DataFrame:
    """Per country and week (its ``monday``): new cases, deaths and swabs, positivity, and the change since the week before."""
    days = increments(daily, keep=("country",)).withColumn("monday", week_start(F.col("report_date")))
    weeks = days.groupBy("country", "monday").agg(F.sum("inc_total_cases").alias("new_cases"), F.sum("inc_deaths").alias("new_deaths"),
                                                 F.sum("inc_swabs").alias("new_swabs"))
    before = Window.partitionBy("country").orderBy(F.unix_date("monday")).rangeBetween(-7, -7)
    return weeks.withColumn("positivity", F.when(F.col("new_swabs") > 0, F.col("new_cases") / F.col("new_swabs"))).withColumn(
        "change", F.col("new_cases") - F.first("new_cases").over(before))


def publish(figures: DataFrame, path: str) -> None:
    """Write the bulletin, or replace the weeks of an earlier one in which a country's figures differ.

    ``revised`` marks the rows that have changed, or come in, since the first
    publication.  Each week is a partition of its own; without new figures
    nothing is written.
    """
    try:
        earlier = figures.sparkSession.read.schema(BULLETIN).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        write_table(figures.withColumn("revised", F.lit(False)), path, ["monday"])
        return
    key = ["country", "monday"]
    old = earlier.select(*key, F.struct(*FIGURES).alias("old"), F.col("revised").alias("was_revised"))
    both = figures.select(*key, F.struct(*FIGURES).alias("new")).join(old, key, "full")
    changed = ~F.col("new").eqNullSafe(F.col("old"))
    # One row per week at most: the calendar bounds what is broadcast.
    weeks = F.broadcast(both.where(changed).select("monday").distinct())
    rows = both.where(F.col("new").isNotNull()).join(weeks, "monday", "left_semi")
    rows = rows.select("country", "new.*", (changed | F.coalesce("was_revised", F.lit(False))).alias("revised"), "monday")
    replace_partitions(rows, path, "monday")


def weekly_bulletin(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Publish the bulletin from the lines received before ``cutoff``, and again once all have arrived."""
    path = f"{out_dir or new_work_dir(spark, 'weekly_bulletin')}/bulletin"
    lines = report_lines(spark, data_dir)
    headers = S.feed_headers(lines)
    for known in (lines.where(F.col("received_at") < F.to_timestamp_ntz(F.lit(cutoff))), lines):
        publish(weekly_figures(S.daily_values(S.parse_report_lines(known, headers))), path)
    monday = F.col("monday")
    return spark.read.schema(BULLETIN).parquet(path).select(
        "country", iso_year(monday).alias("iso_year"), iso_week(monday).alias("week"), *FIGURES, "revised")
