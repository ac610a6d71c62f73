"""Jobs over the wide cumulative series (``series_lines``) and the country lookup.

The common path is lines -> header schema -> valid lines -> latest line per
location -> long rows ``(location, province, country, date, value)``.
Country strings are looked up in a broadcast table of all strings that name a
country, so attaching a continent shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import iso_week, iso_year, week_start, with_iso_week
from trendlens.operators import daily as D
from trendlens.operators.joins import fixed_lookup
from trendlens.operators.ranking import global_rank, top_k, top_k_per_group
from trendlens.operators.resolve import alias_resolution, display_names, resolve_rows, resolve_strings
from trendlens.operators.spelling import nearest_names
from trendlens.operators.stats import summary_by_level, summary_stats
from trendlens.operators.trend import slopes
from trendlens.session import new_work_dir
from trendlens.sources import series as S
from trendlens.sources.lookup import continent_lookup as _continent_lookup
from trendlens.sources.sinks import write_table
from trendlens.sources.tables import countries, country_aliases, series_lines

def trend_order():
    """Steepest slope first, ties by location in byte order."""
    return [F.col("slope").desc(), F.col("location").asc()]


# ---------------------------------------------------------------- building blocks

def long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_long(series_lines(spark, data_dir))


def country_strings(long: DataFrame) -> DataFrame:
    return long.where(F.col("country").isNotNull()).select("country").distinct()


def resolved_countries(spark: SparkSession, data_dir: str, long: DataFrame) -> DataFrame:
    return resolve_strings(country_strings(long), countries(spark, data_dir), country_aliases(spark, data_dir))


def with_continent(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Attach country code and continent of each row's country string (null when unresolved)."""
    return resolve_rows(df, countries(spark, data_dir), country_aliases(spark, data_dir))


def trend_slopes_of(long: DataFrame) -> DataFrame:
    return slopes(long, ["location"], "date", "value").select("location", "n", "slope")


def slopes_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and continent of each location; all rows of a location share its country string."""
    return with_continent(spark, data_dir, slopes(long_rows(spark, data_dir), ["location", "country"], "date", "value"))


def top_trend_rows(long: DataFrame, k: int) -> DataFrame:
    """Every row of the k locations with the steepest slope (ties by location)."""
    top = top_k(trend_slopes_of(long), k, trend_order()).select("location", "slope")
    # k rows by construction: the broadcast is bounded by the parameter.
    return long.join(F.broadcast(top), "location", "inner")


def weekly_stats(df: DataFrame, value: str = "value", with_n: bool = False) -> DataFrame:
    df = with_iso_week(df, "date")
    return summary_stats(df, ["iso_year", "week", "continent"], value, with_n=with_n)


# ---------------------------------------------------------------- parsing

def series_long(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long rows of the latest line of every location, written as a table."""
    path = f"{out_dir or new_work_dir(spark, 'series_long')}/series_long"
    write_table(long_rows(spark, data_dir), path)
    return spark.read.parquet(path)


def quarantine_series_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-header series lines failing validation, with the first rule broken, written as a table of their own."""
    path = f"{out_dir or new_work_dir(spark, 'quarantine_series_lines')}/series_quarantine"
    write_table(S.quarantine_series_lines(series_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def series_header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header day label with its date and ISO week keys."""
    return S.series_header_dates(series_lines(spark, data_dir))


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location key of every valid series line."""
    return S.location_keys(series_lines(spark, data_dir))


def series_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series file: line counts by kind, superseded lines and winning locations."""
    return S.series_file_summary(series_lines(spark, data_dir))


# ---------------------------------------------------------------- countries

def continent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country lookup with the continent label of each country."""
    return _continent_lookup(countries(spark, data_dir))


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code and continent of every distinct country string of the series."""
    return resolved_countries(spark, data_dir, long_rows(spark, data_dir))


def country_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country strings rewritten through the alias table."""
    return alias_resolution(country_strings(long_rows(spark, data_dir)), country_aliases(spark, data_dir))


def country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each country string written as a code, else the string itself."""
    return display_names(country_strings(long_rows(spark, data_dir)), countries(spark, data_dir))


def misspelt_countries(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """The country that each unresolved country string is nearest to, if a few typing errors can explain it."""
    names = countries(spark, data_dir).select(F.col("country_name").alias("suggestion"), "country_code").unionByName(
        country_aliases(spark, data_dir).select(F.col("alias").alias("suggestion"), "country_code"))
    return nearest_names(resolve_country_names(spark, data_dir).where("country_code IS NULL").select("country"), names, max_distance)


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country strings with no continent, with their location and row counts."""
    long = long_rows(spark, data_dir)
    counts = long.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count_distinct("location").alias("locations"), F.count(F.lit(1)).alias("rows"))
    return with_continent(spark, data_dir, counts).where(F.col("continent").isNull()).select(
        "country", "country_code", "locations", "rows")


# ---------------------------------------------------------------- totals

def weekly_continent_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of cumulative counts per continent over every location."""
    long = long_rows(spark, data_dir)
    return weekly_stats(with_continent(spark, data_dir, long), with_n=True).select(
        "iso_year", "week", "continent", "n", "mean", "stddev", "min", "max")


def statistics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of cumulative counts for every location, country, continent and the world, all from one pass."""
    rows = with_iso_week(with_continent(spark, data_dir, long_rows(spark, data_dir)), "date")
    levels = {"continent": "continent", "country": "country_code", "location": "location"}
    return summary_by_level(rows, ["iso_year", "week"], levels, "world", "value")


def series_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_continent(spark, data_dir, long_rows(spark, data_dir))
    return rows.groupBy("country_code", "date").agg(F.count(F.lit(1)).alias("locations"),
                                                     F.sum("value").alias("total"))


def series_daily_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cumulative totals per resolved country code (unresolved under null)."""
    return series_totals_by_country(spark, data_dir)


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sum of cumulative counts per continent."""
    long = long_rows(spark, data_dir)
    rows = with_continent(spark, data_dir, long)
    return rows.groupBy("continent", "date").agg(F.count(F.lit(1)).alias("locations"), F.sum("value").alias("total"))


def report_series_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-based national case totals against the series' country totals, day by day."""
    from trendlens.plans.feeds import daily_rows
    feed = daily_rows(spark, data_dir).groupBy("country", "report_date").agg(F.sum("total_cases").alias("feed_total"))
    codes = countries(spark, data_dir).select(F.col("country_code3").alias("country"), "country_code")
    feed = feed.join(fixed_lookup(codes), "country", "inner").groupBy(
        "country_code", F.col("report_date").alias("date")).agg(F.sum("feed_total").alias("feed_total"))
    series = series_totals_by_country(spark, data_dir).where(F.col("country_code").isNotNull()).select(
        "country_code", "date", F.col("total").alias("series_total"))
    out = feed.join(series, ["country_code", "date"], "full")
    return out.select("country_code", "date", "feed_total", "series_total",
                      (F.col("series_total") - F.col("feed_total")).alias("diff"))


# ---------------------------------------------------------------- trends

def series_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each location's first observation."""
    long = long_rows(spark, data_dir).select("location", "date", "value")
    return D.day_index(long, ["location"], "date")


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of every location with at least two rows."""
    return trend_slopes_of(long_rows(spark, data_dir))


def rank_by_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location ranked by slope, steepest first, ties by location."""
    s = trend_slopes_of(long_rows(spark, data_dir)).select("location", "slope")
    return global_rank(s, trend_order()).select("location", "slope", "rank")


def top_k_series(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Every observation of the k steepest-growing locations."""
    return top_trend_rows(long_rows(spark, data_dir), k).select("location", "date", "value", "slope")


def top_trend_weekly_stats_of(spark: SparkSession, data_dir: str, long: DataFrame, k: int = 100) -> DataFrame:
    """Weekly continent statistics of cumulative counts over the k steepest locations."""
    kept = top_trend_rows(long, k)
    rows = with_continent(spark, data_dir, kept)
    return weekly_stats(rows).select("iso_year", "week", "continent", "mean", "stddev", "min", "max")


def top_trend_weekly_stats(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Weekly mean, population stddev, min and max per continent over the k steepest locations."""
    return top_trend_weekly_stats_of(spark, data_dir, long_rows(spark, data_dir), k)


def top_trend_weekly_stats_by_country(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """As the top-k weekly statistics, with provinces first summed into one series per country string."""
    long = long_rows(spark, data_dir).where(F.col("country").isNotNull())
    summed = long.groupBy("country", "date").agg(F.sum("value").alias("value"))
    as_loc = summed.select(F.col("country").alias("location"), "country", "date", "value")
    return top_trend_weekly_stats_of(spark, data_dir, as_loc, k)


def top_trend_per_continent(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k steepest-growing locations within each continent."""
    s = slopes_with_continent(spark, data_dir)
    top = top_k_per_group(s, ["continent"], k, trend_order())
    return top.select("continent", F.col("rank").cast("int").alias("rank"), "location", "slope")


def weekly_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each location within each ISO week (weeks with two rows or more)."""
    long = with_iso_week(long_rows(spark, data_dir), "date")
    return slopes(long, ["location", "iso_year", "week"], "date", "value")


def top_trend_stability(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """How many of each ISO week's k steepest locations were among the k steepest of the week before.

    Only weeks whose preceding calendar week has slopes too give a row.
    """
    long = long_rows(spark, data_dir).withColumn("monday", week_start(F.col("date")))
    weekly = slopes(long, ["location", "monday"], "date", "value").where(F.col("slope").isNotNull())
    top = top_k_per_group(weekly, ["monday"], k, trend_order())
    # Each location stands in its own week and, as a predecessor, in the next one.
    uses = F.explode(F.array(F.struct("monday", F.lit(True).alias("now")),
                             F.struct(F.date_add("monday", 7).alias("monday"), F.lit(False).alias("now"))))
    seen = top.select("location", uses.alias("_u")).groupBy("_u.monday", "location").agg(
        F.bool_or("_u.now").alias("now"), F.bool_or(~F.col("_u.now")).alias("before"))
    out = seen.groupBy("monday").agg(F.count_if("now").alias("locations"), F.count_if("before").alias("prev_locations"),
                                     F.count_if(F.col("now") & F.col("before")).alias("overlap"))
    out = out.where((F.col("locations") > 0) & (F.col("prev_locations") > 0)).withColumnRenamed("monday", "date")
    return with_iso_week(out, "date").select("iso_year", "week", "locations", "prev_locations", "overlap")


def series_daily_increments_of(long: DataFrame) -> DataFrame:
    inc = D.forward_increments(long.select("location", "country", "date", "value"), ["location"], "date", ["value"])
    return inc.withColumnRenamed("inc_value", "increment")


def series_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward daily increments of each location's cumulative counts."""
    return series_daily_increments_of(long_rows(spark, data_dir)).select("location", "date", "increment")


def weekly_series_increment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of series' daily increments per continent."""
    long = long_rows(spark, data_dir)
    inc = with_continent(spark, data_dir, series_daily_increments_of(long))
    return weekly_stats(inc, "increment", with_n=True).select(
        "iso_year", "week", "continent", "n", "mean", "stddev", "min", "max")


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each location's count took to double up to its last observation."""
    long = long_rows(spark, data_dir).select("location", "date", "value")
    last = long.groupBy("location").agg(F.max_by(F.struct("date", "value"), "date").alias("_l")).select(
        "location", F.col("_l.date").alias("last_date"), F.col("_l.value").alias("last_value"))
    last = last.where(F.col("last_value") > 0)
    cand = long.join(last, "location", "inner").where(
        (F.col("date") < F.col("last_date")) & (F.col("value") <= F.col("last_value") / 2))
    half = cand.groupBy("location").agg(F.max("date").alias("half_date"))
    out = last.join(half, "location", "left")
    return out.select("location", "last_date", "last_value", "half_date",
                      F.datediff("last_date", "half_date").cast("int").alias("doubling_days"))


def weekly_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each location's count took to double, as of its last day in every ISO week.

    A location's days, as many as the header has, are gathered once; the
    weeks are cut from them without another join.
    """
    days = long_rows(spark, data_dir).groupBy("location").agg(
        F.sort_array(F.collect_list(F.struct("date", "value"))).alias("days"))

    def closes_week(day, i):
        following = F.get(F.col("days"), i + 1)["date"]
        return (day["value"] > 0) & (following.isNull() | (week_start(following) != week_start(day["date"])))

    def doubled(last):
        halves = F.filter("days", lambda day: (day["date"] < last["date"]) & (day["value"] <= last["value"] / 2))
        return F.struct(last["date"].alias("last_date"), last["value"].alias("last_value"),
                        F.array_max(F.transform(halves, lambda day: day["date"])).alias("half_date"))

    weeks = days.select("location", F.inline(F.transform(F.filter("days", closes_week), doubled)))
    return weeks.select("location", iso_year(F.col("last_date")).alias("iso_year"), iso_week(F.col("last_date")).alias("week"),
                        "last_date", "last_value", "half_date",
                        F.datediff("last_date", "half_date").cast("int").alias("doubling_days"))


def first_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date with a positive cumulative count per location."""
    long = long_rows(spark, data_dir).where(F.col("value") > 0)
    g = long.groupBy("location").agg(F.min_by(F.struct("date", "value"), "date").alias("_f"))
    return g.select("location", F.col("_f.date").alias("first_date"), F.col("_f.value").alias("first_value"))


def weekly_growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week growth of each location's last value in the week."""
    long = with_iso_week(long_rows(spark, data_dir), "date")
    wk = long.groupBy("location", "iso_year", "week").agg(
        F.max_by("value", "date").alias("value"), F.min(week_start(F.col("date"))).alias("_monday"))
    prev = wk.select("location", F.date_add("_monday", 7).alias("_monday"), F.col("value").alias("prev_value"))
    out = wk.join(prev, ["location", "_monday"], "left")
    ratio = F.when(F.col("prev_value") != 0, F.col("value") / F.col("prev_value"))
    return out.select("location", "iso_year", "week", "value", "prev_value", ratio.alias("ratio"))


def series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's values as one vector aligned with the sorted header dates."""
    lines = series_lines(spark, data_dir)
    # The header is the schema: its distinct day labels (one per column) are read
    # once, like a CSV reader reads its header, and become a literal array.
    dates = [r["date"] for r in S.series_header_dates(lines).select("date").distinct().orderBy("date").collect()]
    axis = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    long = S.series_long(lines)
    per = long.groupBy("location").agg(F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("_m"))
    per = per.select("location", F.transform(axis, lambda d: F.try_element_at(F.col("_m"), d)).alias("values"))
    return per.withColumn("n_values", F.size(F.filter("values", lambda v: v.isNotNull())).cast("int"))


def weekly_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's values cut into date-ordered lists, one per ISO week."""
    long = with_iso_week(long_rows(spark, data_dir), "date")
    g = long.groupBy("location", "iso_year", "week").agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_v"))
    return g.select("location", "iso_year", "week", F.col("_v.value").alias("values"))


def pooled_week_values(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """All values of the k steepest locations per ISO week and continent, sorted."""
    long = long_rows(spark, data_dir)
    rows = with_iso_week(with_continent(spark, data_dir, top_trend_rows(long, k)), "date")
    g = rows.groupBy("iso_year", "week", "continent").agg(F.sort_array(F.collect_list("value")).alias("values"))
    return g.withColumn("n", F.size("values").cast("bigint"))


def approx_slope_quantiles_by_continent(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of location slopes per continent."""
    s = slopes_with_continent(spark, data_dir)
    g = s.groupBy("continent").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("slope", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select("continent", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))

