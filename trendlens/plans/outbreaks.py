"""From reported counters to outbreaks: repaired counters, daily new cases, alerts and epidemic waves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.monotone import never_falling
from trendlens.plans.feeds import INCREMENT_COUNTERS, daily_rows, with_missing_days

#: New cases may be fractions, whose sums are exact up to so many decimals; thresholds are compared at that precision.
CASE_DECIMALS = 6
WAVE_SCHEMA = "country STRING, wave INT, start_date DATE, peak_date DATE, peak_cases DOUBLE, end_date DATE"


# ---------------------------------------------------------------- repaired counters

def repaired(daily: DataFrame, counters: list[str]) -> DataFrame:
    """``file, report_date``, the repaired ``counters`` and ``changed``, for daily rows of feeds.

    A feed's days are put in one row, which its calendar bounds however many
    lines it sent, so that a batch of feeds is repaired at once.
    """
    series = daily.groupBy("file").agg(F.array_sort(F.collect_list(F.struct("report_date", *counters))).alias("days"))
    fixed = series.select("file", "days", *[never_falling(F.col("days")[c]).alias(c) for c in counters])
    days = fixed.select("file", F.explode(F.arrays_zip("days", *counters)).alias("day"))
    changed = [F.col("day")[c] != F.col("day.days")[c].cast("double") for c in counters]
    return days.select("file", "day.days.report_date", *[F.col("day")[c].alias(c) for c in counters],
                       F.greatest(F.lit(False), *changed).alias("changed"))


def repaired_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The never-falling series closest to each feed's cumulative counters, and where it differs from the report."""
    return repaired(daily_rows(spark, data_dir), INCREMENT_COUNTERS)


# ---------------------------------------------------------------- new cases

def new_cases_of(daily: DataFrame) -> DataFrame:
    """``file, report_date, new_cases`` for every date after a feed's first.

    Falling totals are repaired and missing days interpolated first, so new
    cases are never negative and a gap loses none.
    """
    full = with_missing_days(repaired(daily, ["total_cases"]), ["total_cases"])
    feed = Window.partitionBy("file").orderBy("report_date")
    rise = full.select("file", "report_date", (F.col("total_cases") - F.lag("total_cases").over(feed)).alias("new_cases"))
    return rise.where(F.col("new_cases").isNotNull())


def outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds and days on which new cases jump well above the feed's own recent level.

    The level is that of the seven dates from nine to three days before.  An
    alert needs five new cases and more than its mean plus three sample
    standard deviations.
    """
    new = new_cases_of(daily_rows(spark, data_dir))
    feed = Window.partitionBy("file").orderBy("report_date")
    level = feed.rowsBetween(-9, -3)
    judged = new.select("file", "report_date", "new_cases", F.count(F.lit(1)).over(feed.rowsBetween(-9, 0)).alias("dates"),
                        F.avg("new_cases").over(level).alias("expected"), F.stddev_samp("new_cases").over(level).alias("spread"))
    judged = judged.where("dates = 10").withColumn("threshold", F.col("expected") + 3 * F.col("spread"))
    # What lies this close to the threshold equals it but for rounding.
    margin = F.greatest(F.lit(1e-9), F.col("new_cases") * 1e-13)
    alerts = judged.where((F.col("new_cases") >= 5 - 1e-9) & (F.col("new_cases") - F.col("threshold") > margin))
    return alerts.select("file", "report_date", "new_cases", "expected", "threshold")


# ---------------------------------------------------------------- waves

def national_weeks(new: DataFrame, country: DataFrame) -> DataFrame:
    """``country, report_date, cases``: new cases of the seven days that end on each date, from a country's seventh on.

    Decimal sums don't depend on the order of the feeds.
    """
    exact = F.col("new_cases").cast("decimal(28,9)")
    national = new.join(country, "file").groupBy("country", "report_date").agg(F.sum(exact).alias("new"))
    span = national.groupBy("country").agg(F.min("report_date").alias("first"), F.max("report_date").alias("last"))
    days = span.select("country", "first", F.explode(F.sequence("first", "last")).alias("report_date"))
    days = days.join(national, ["country", "report_date"], "left")
    week = Window.partitionBy("country").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    sums = days.withColumn("cases", F.round(F.coalesce(F.sum("new").over(week), F.lit(0)), CASE_DECIMALS).cast("double"))
    return sums.where(F.datediff("report_date", "first") >= 6).select("country", "report_date", "cases")


def waves(days: Iterable[tuple], least: float = 100, growth: float = 2) -> Iterator[tuple]:
    """Start, peak, peak value and end of each wave in ordered pairs of a date and a value; the end is None while it lasts.

    A wave starts at ``least`` or more, once the value is ``growth`` times the
    lowest since the wave before; it ends once the value is down to its peak's
    half.
    """
    low, start, peak, top = None, None, None, 0.0
    for date, value in days:
        if start is None:
            low = value if low is None else min(low, value)
            if value >= least and value >= growth * low:
                start, peak, top = date, date, value
        elif value > top:
            peak, top = date, value
        elif value <= top / 2:
            yield start, peak, top, date
            low, start = value, None
    if start is not None:
        yield start, peak, top, None


def _country_waves(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    found = waves(days.sort_values("report_date")[["report_date", "cases"]].itertuples(index=False, name=None))
    rows = [(key[0], number, *wave) for number, wave in enumerate(found, 1)]
    return pd.DataFrame(rows, columns=["country", "wave", "start_date", "peak_date", "peak_cases", "end_date"])


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country's epidemic waves started, peaked and ended, from its new cases of seven days.

    A feed counts for the country of its latest report.  Each country's days
    are read in order in one group, which the calendar bounds.
    """
    daily = daily_rows(spark, data_dir)
    country = daily.groupBy("file").agg(F.max_by("country", "report_date").alias("country"))
    return national_weeks(new_cases_of(daily), country).groupBy("country").applyInPandas(_country_waves, WAVE_SCHEMA)
