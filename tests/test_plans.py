"""Plan shape and output order of the two reports."""

import os

from trendlens.plans import feeds, series


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    weekly = feeds.weekly_mean_increments_of(feeds.daily_rows(spark, sf001))
    stats = series.top_trend_weekly_stats(spark, sf001)
    for df in (weekly, stats):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        assert "collect_list" not in plan


def test_top_k_is_bounded_and_limited_before_lookup(spark, sf001):
    plan = plan_text(series.top_k_series(spark, sf001, k=5))
    assert "TakeOrderedAndProject(limit=5" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(feeds.top_feeds_by_weekly_cases(spark, sf001, k=3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = series.continent_lookup(spark, sf001)
    plan = plan_text(df)
    assert "country_code3" not in plan.split("ReadSchema")[1].split("\n")[0]
