"""Jobs over the daily report feeds (``report_lines``).

The common path is lines -> validation -> valid rows -> daily rows (one per
feed file and report day, the latest valid line winning).  Everything below
that is an operator on the daily rows: increments, weekly means, national
totals, quality checks.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import iso_week, iso_year, with_iso_week
from trendlens.operators import daily as D
from trendlens.operators.joins import fixed_lookup
from trendlens.operators.ranking import top_k_per_group
from trendlens.operators.stats import summary_stats, weekly_means
from trendlens.session import checkpoint_root, new_work_dir
from trendlens.sources import feeds as S
from trendlens.sources.lookup import continent_label
from trendlens.sources.sinks import write_table
from trendlens.sources.tables import countries, report_lines

INCREMENT_COUNTERS = ["recovered", "deaths", "total_cases", "swabs"]


# ---------------------------------------------------------------- building blocks

def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_report_lines(report_lines(spark, data_dir))


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_values(parsed_rows(spark, data_dir))


def increments(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forward daily increments of the cumulative counters, per file; ``keep`` names further columns to carry."""
    inc = D.forward_increments(daily.select("file", "report_date", *keep, *INCREMENT_COUNTERS),
                               ["file"], "report_date", INCREMENT_COUNTERS)
    return inc.select("file", "report_date", *keep, *[f"inc_{c}" for c in INCREMENT_COUNTERS])


def increments_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increments with ISO week and the continent of the feed's 3-letter country field."""
    look = countries(spark, data_dir).select(F.col("country_code3").alias("country"),
                                             continent_label(F.col("continent_code")).alias("continent"))
    inc = increments(daily_rows(spark, data_dir), keep=("country",))
    return with_iso_week(inc.join(fixed_lookup(look), "country", "left"), "report_date")


# ---------------------------------------------------------------- parsing

def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid feed line (headers dropped, repeats kept)."""
    return parsed_rows(spark, data_dir)


def quarantine_report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-header feed lines failing validation, with the first rule broken, written as a table of their own."""
    path = f"{out_dir or new_work_dir(spark, 'quarantine_report_lines')}/quarantine"
    write_table(S.quarantine_report_lines(report_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report days with the previous calendar day and ISO week keys."""
    d = parsed_rows(spark, data_dir).select("report_date").distinct()
    return d.select("report_date", F.date_sub("report_date", 1).alias("previous_day"),
                    iso_year(F.col("report_date")).alias("iso_year"), iso_week(F.col("report_date")).alias("week"))


# ---------------------------------------------------------------- daily rows

def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's counters on its latest report day."""
    cols = ["country", "report_date", "total_positive", "recovered", "deaths", "total_cases", "swabs", "people_tested"]
    d = daily_rows(spark, data_dir)
    return (d.groupBy("file").agg(F.max_by(F.struct(*cols), F.col("report_date")).alias("_r"))
            .select("file", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def national_totals(daily: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    sums = ["total_positive", "new_positive", "recovered", "deaths", "total_cases", "swabs", "people_tested", *extra]
    return daily.groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("feeds"), *[F.sum(c).alias(c) for c in sums])


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National daily totals summed over each country's feeds."""
    return national_totals(daily_rows(spark, data_dir))


def daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward daily increments of recovered, deaths, total cases and swabs per feed."""
    return increments(daily_rows(spark, data_dir))


def next_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed day joined with the same feed's next calendar day (left outer)."""
    d = daily_rows(spark, data_dir).select("file", "report_date", "recovered", "swabs")
    return D.next_day_join(d, ["file"], "report_date", ["recovered", "swabs"]).select(
        "file", "report_date", "recovered", "swabs", "next_recovered", "next_swabs")


def drop_first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's days except its earliest."""
    d = daily_rows(spark, data_dir).select("file", "report_date", "recovered", "swabs")
    return D.drop_first_observation(d, ["file"], "report_date")


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cumulative counter falls below the feed's previous present day."""
    d = daily_rows(spark, data_dir).select("file", "report_date", *INCREMENT_COUNTERS)
    p = D.previous_present(d, ["file"], "report_date", INCREMENT_COUNTERS)
    # All counters of a day are compared at once, so the lines are read and parsed once.
    pairs = F.array(*[F.struct(F.lit(c).alias("counter"), F.col("prev_report_date").alias("previous_date"),
                               F.col(f"prev_{c}").alias("previous_value"), F.col(c).alias("value")) for c in INCREMENT_COUNTERS])
    fallen = F.filter(pairs, lambda pair: pair["value"] < pair["previous_value"])
    return p.select("file", "report_date", F.inline(fallen))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of missing days strictly inside each feed's reporting span."""
    d = D.next_present_date(daily_rows(spark, data_dir).select("file", "report_date"), ["file"], "report_date")
    g = d.where(F.datediff("next_date", "report_date") > 1)
    return g.select("file", F.date_add("report_date", 1).alias("gap_start"),
                    F.date_sub("next_date", 1).alias("gap_end"),
                    (F.datediff("next_date", "report_date") - 1).cast("int").alias("days"))


def counter_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows whose counters break the bulletin's arithmetic identities."""
    d = daily_rows(spark, data_dir)
    rules = [
        ("hospitalized", F.col("hospitalized_with_symptoms") + F.col("intensive_care"), F.col("total_hospitalized")),
        ("positive", F.col("total_hospitalized") + F.col("home_isolation"), F.col("total_positive")),
        ("cases", F.col("total_positive") + F.col("recovered") + F.col("deaths"), F.col("total_cases")),
    ]
    parts = [d.select("file", "report_date", F.lit(name).alias("rule"), exp.alias("expected"), act.alias("actual"))
             .where(~F.col("expected").eqNullSafe(F.col("actual"))) for name, exp, act in rules]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def new_positive_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose new positives differ from the rise in total cases since the previous calendar day."""
    d = daily_rows(spark, data_dir).select("file", "report_date", "new_positive", "total_cases")
    w = Window.partitionBy("file").orderBy(F.unix_date("report_date")).rangeBetween(-1, -1)
    p = d.withColumn("previous_total", F.first("total_cases").over(w)).withColumn(
        "_has_prev", F.count(F.lit(1)).over(w) > 0)
    p = p.where(F.col("_has_prev")).withColumn("expected", F.col("total_cases") - F.col("previous_total"))
    return p.where(~F.col("new_positive").eqNullSafe(F.col("expected"))).select(
        "file", "report_date", "new_positive", "expected", "previous_total")


def impute_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each feed's span; missing days linearly interpolated between present days."""
    return with_missing_days(daily_rows(spark, data_dir), INCREMENT_COUNTERS)


def with_missing_days(daily: DataFrame, cols: list[str]) -> DataFrame:
    """``file, report_date``, the counters ``cols`` and ``imputed`` for every day of each feed's span."""
    d = daily.select("file", "report_date", *[F.col(c).cast("double").alias(c) for c in cols])
    w = Window.partitionBy("file").orderBy(F.unix_date("report_date"))
    n = d.withColumn("_b", F.lead("report_date").over(w))
    for c in cols:
        n = n.withColumn(f"_b_{c}", F.lead(c).over(w))
    present = d.withColumn("imputed", F.lit(False))
    gaps = n.where(F.datediff("_b", "report_date") > 1)
    gaps = gaps.withColumn("_d", F.explode(F.sequence(F.date_add("report_date", 1), F.date_sub("_b", 1))))
    frac = F.datediff("_d", "report_date") / F.datediff("_b", "report_date")
    filled = gaps.select("file", F.col("_d").alias("report_date"),
                         *[(F.col(c) + (F.col(f"_b_{c}") - F.col(c)) * frac).alias(c) for c in cols],
                         F.lit(True).alias("imputed"))
    return present.unionByName(filled)


def rolling_7day_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of daily new cases and swab increments (missing days not counted)."""
    inc = daily_increments(spark, data_dir)
    days, (cases, swabs) = D.trailing_mean(inc, ["file"], "report_date", ["inc_total_cases", "inc_swabs"], 7)
    return inc.select("file", "report_date", days.cast("int").alias("days"),
                      cases.alias("avg_new_cases"), swabs.alias("avg_new_swabs"))


# ---------------------------------------------------------------- quality of the raw feed

def corrected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed days whose valid lines carry differing counters, with first and last versions."""
    p = parsed_rows(spark, data_dir)
    g = p.groupBy("file", "report_date").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_distinct(F.struct(*S.COUNTERS)).cast("int").alias("distinct_versions"),
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.min_by("total_cases", "line_no").alias("total_cases_first"),
        F.max_by("total_cases", "line_no").alias("total_cases_last"))
    return g.where(F.col("distinct_versions") > 1)


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-header lines a feed sent more than once with identical cleaned text."""
    body = S.non_header_lines(report_lines(spark, data_dir))
    g = body.groupBy("file", "text").agg(F.min("line_no").alias("first_line_no"),
                                         F.max("line_no").alias("last_line_no"),
                                         F.count(F.lit(1)).cast("int").alias("copies"))
    return g.where(F.col("copies") > 1).select("file", "first_line_no", "last_line_no", "copies")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines received on or after the second day after their report day."""
    p = parsed_rows(spark, data_dir)
    cutoff = F.to_timestamp_ntz(F.date_add("report_date", 2).cast("string"))
    late = p.where(F.col("received_at") >= cutoff)
    return late.select("file", "line_no", "report_date", "received_at",
                       F.datediff(F.to_date("received_at"), F.col("report_date")).cast("int").alias("delay_days"))


def note_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Sets of note codes that stand together on at least two daily reports and ``min_share`` of those with a code.

    FP-growth shares the notes out by their codes, so no task needs them all.
    ``lift`` compares a set's share with what chance would give.
    """
    checkpoint_root(spark)
    codes = F.array_distinct(F.filter(F.split("note_en", ";", -1), lambda code: code != ""))
    notes = daily_rows(spark, data_dir).select(codes.alias("codes")).where(F.size("codes") > 0).checkpoint()
    total = notes.count()
    least = max(2, ceil(Fraction(str(min_share)) * total))
    # Half a note less, as rounding could ask for one more.
    sets = FPGrowth(itemsCol="codes", minSupport=min(1.0, (least - 0.5) / max(1, total))).fit(notes).freqItemsets
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), F.col("freq").alias("alone"))
    several = sets.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.array_sort("items").alias("codes"), F.col("freq").alias("notes"))
    shares = several.select("*", F.explode("codes").alias("code")).join(single, "code").groupBy("codes", "notes").agg(
        F.collect_list(F.col("alone") / total).alias("shares"))
    by_chance = F.aggregate("shares", F.lit(1.0), lambda product, share: product * share)
    return shares.select("codes", "notes", (F.col("notes") / total / by_chance).alias("lift"))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: line counts by kind and the reporting span."""
    return S.line_counts(report_lines(spark, data_dir))


# ---------------------------------------------------------------- weekly reports

def weekly_mean_increments_of(daily: DataFrame) -> DataFrame:
    """Per file and ISO week: mean forward increment of recovered and swabs over the days present."""
    inc = D.forward_increments(daily.select("file", "report_date", "recovered", "swabs"),
                               ["file"], "report_date", ["recovered", "swabs"])
    inc = with_iso_week(inc, "report_date")
    return weekly_means(inc, ["file", "iso_year", "week"], ["inc_recovered", "inc_swabs"], prefix="").select(
        "file", "iso_year", "week", F.col("inc_recovered").alias("mean_recovered"),
        F.col("inc_swabs").alias("mean_swabs"))


def weekly_mean_increments_all_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and ISO week: mean forward increment of every cumulative counter."""
    cols = S.CUMULATIVE
    d = daily_rows(spark, data_dir).select("file", "report_date", *cols)
    inc = with_iso_week(D.forward_increments(d, ["file"], "report_date", cols), "report_date")
    return inc.groupBy("file", "iso_year", "week").agg(*[F.avg(f"inc_{c}").alias(f"mean_{c}") for c in cols])


def weekly_mean_increments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and ISO week: mean forward increment of the national recovered and swabs totals."""
    d = daily_rows(spark, data_dir)
    t = d.groupBy("country", "report_date").agg(F.sum("recovered").alias("recovered"), F.sum("swabs").alias("swabs"))
    inc = with_iso_week(D.forward_increments(t, ["country"], "report_date", ["recovered", "swabs"]), "report_date")
    return inc.groupBy("country", "iso_year", "week").agg(
        F.avg("inc_recovered").alias("mean_recovered"), F.avg("inc_swabs").alias("mean_swabs"))


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and ISO week: new cases over new swabs from daily increments."""
    inc = with_iso_week(daily_increments(spark, data_dir), "report_date")
    g = inc.groupBy("file", "iso_year", "week").agg(F.sum("inc_total_cases").alias("new_cases"),
                                                    F.sum("inc_swabs").alias("new_swabs"))
    return g.withColumn("positivity", F.when(F.col("new_swabs") > 0, F.col("new_cases") / F.col("new_swabs")))


def weekly_mean_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and ISO week: mean daily hospital and intensive-care occupancy."""
    t = national_totals(daily_rows(spark, data_dir), extra=("total_hospitalized", "intensive_care"))
    t = with_iso_week(t, "report_date")
    return t.groupBy("country", "iso_year", "week").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("total_hospitalized").alias("mean_hospitalized"),
        F.avg("intensive_care").alias("mean_intensive_care"))


def weekly_increment_stats_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean, population stddev, min and max of feeds' daily case increments per continent."""
    inc = increments_with_continent(spark, data_dir)
    return summary_stats(inc, ["iso_year", "week", "continent"], "inc_total_cases")


def weekly_new_cases_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases per continent summed over feeds' daily increments."""
    inc = increments_with_continent(spark, data_dir)
    return inc.groupBy("iso_year", "week", "continent").agg(
        F.count_distinct("file").alias("feeds"), F.count(F.lit(1)).alias("days"),
        F.sum("inc_total_cases").alias("new_cases"))


def top_feeds_by_weekly_cases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per ISO week, the k feeds with the largest summed daily case increments."""
    inc = with_iso_week(daily_increments(spark, data_dir), "report_date")
    wk = inc.groupBy("iso_year", "week", "file").agg(F.sum("inc_total_cases").alias("cases"))
    top = top_k_per_group(wk, ["iso_year", "week"], k, [F.col("cases").desc(), F.col("file").asc()])
    return top.select("iso_year", "week", F.col("rank").cast("int").alias("rank"), "file", "cases")


def approx_weekly_increment_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily case increments per continent and ISO week."""
    inc = increments_with_continent(spark, data_dir)
    g = inc.groupBy("iso_year", "week", "continent").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("inc_total_cases", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("iso_year", "week", "continent", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_feeds_per_country(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct feeds and report days per country."""
    p = parsed_rows(spark, data_dir)
    return p.groupBy("country").agg(F.approx_count_distinct("file", rsd).alias("feeds"),
                                    F.approx_count_distinct("report_date", rsd).alias("days"))

