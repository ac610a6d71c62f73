"""Jobs run on a small invented data folder, with results worked out by hand."""

import datetime as dt
import os

import pytest

from trendlens.plans import feeds, series

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(28)]  # four ISO weeks
NEW_CASES = [(7 * i * i + 3 * i) % 11 for i in range(25)] + [0, 4]


def feed(file, country, totals, corrections=()):
    """Feed lines received on their day; each entry of `totals` is recovered, deaths, cases and swabs."""
    rows = [(day, dt.datetime.combine(day, dt.time(19)), values) for day, values in zip(DAYS, totals)] + list(corrections)
    lines = [f"{day}T18:00:00,{country},0,0,0,0,0,0,0,{values[0]},{values[1]},{values[2]},{values[3]},,," for day, _, values in rows]
    times = [DAYS[0], *(at for _, at, _ in rows)]
    times[0] = dt.datetime.combine(DAYS[0], dt.time(1))
    return [(file, i, at, line) for i, (at, line) in enumerate(zip(times, ["report_time,country", *lines]))]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Made-up counters of three countries."""
    folder = str(tmp_path_factory.mktemp("data"))
    cases = [sum(NEW_CASES[:i]) for i in range(28)]
    deaths = [sum(NEW_CASES[: max(0, i - 2)]) for i in range(28)]  # every case dies two days later
    late = [(DAYS[2], dt.datetime(2024, 1, 12), (50, 0, 0, 0))]
    lines = [*feed("a1.csv", "AAA", [(i, 0, 3 * i, 2 * i) for i in range(28)]), *feed("a2.csv", "AAA", [(0, 0, i, 0) for i in range(28)]),
             *feed("b.csv", "BBB", [(0, d, c, 0) for c, d in zip(cases, deaths)]),
             *feed("c.csv", "CCC", [(0, 0, 0, 0), (10, 0, 0, 0), (20, 0, 0, 0)], late)]
    counts = {"North,Alphaland": [2 * i for i in range(28)], "South,Alpha Land": range(28), ",Betaland": [5 * i for i in range(28)],
              ",Gammaland": ["", *[0] * 27]}
    rows = ["Province/State,Country/Region,Lat,Long," + ",".join(f"{d.month}/{d.day}/{d:%y}" for d in DAYS)]
    rows += [f"{name},1,1," + ",".join(map(str, values)) for name, values in counts.items()]
    tables = {
        "report_lines": (lines, "file STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING"),
        "series_lines": ([("s.csv", i, row) for i, row in enumerate(rows)], "file STRING, line_no INT, line STRING"),
        "countries": ([("AA", "AAA", "Alphaland", "EU"), ("BB", "BBB", "Betaland", "AS"), ("CC", "CCC", "Gammaland", "--")],
                      "country_code STRING, country_code3 STRING, country_name STRING, continent_code STRING"),
        "country_aliases": ([("Alpha Land", "AA")], "alias STRING, country_code STRING"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reconciliation(spark, data):
    got = {(r.country_code, r.date): r[2:] for r in series.report_series_reconciliation(spark, data).collect()}
    assert got["AA", DAYS[5]] == (20, 15.0, -5.0)
    assert got["CC", DAYS[0]] == (0, None, None) and got["CC", DAYS[9]] == (None, 0.0, None)


def test_approximate_reports(spark, data):
    distinct = {r.country: (r.feeds, r.days) for r in feeds.approx_distinct_feeds_per_country(spark, data).collect()}
    assert distinct == {"AAA": (2, 28), "BBB": (1, 28), "CCC": (1, 3)}
    weekly = {(r.week, r.continent): (r.n, r.p50, r.p90) for r in feeds.approx_weekly_increment_quantiles(spark, data).collect()}
    assert weekly[1, "EUROPA"] == (14, 1, 3)
    slopes = {r.continent: r[1:] for r in series.approx_slope_quantiles_by_continent(spark, data).collect()}
    assert slopes == {"EUROPA": (2, 1.0, 1.0, 2.0), "ASIA": (1, 5.0, 5.0, 5.0), None: (1, 0.0, 0.0, 0.0)}


def test_top_countries(spark, data):
    got = {r.week: r[2:] for r in series.top_trend_weekly_stats_by_country(spark, data, k=1).collect()}
    assert got[1] == ("ASIA", 15.0, 10.0, 0.0, 30.0) and len(got) == 4


def test_stability_and_doubling(spark, data):
    rows = sorted(series.top_trend_stability(spark, data, k=2).collect())
    assert [tuple(r) for r in rows] == [(2024, week, 2, 2, 2) for week in (2, 3, 4)]
    got = {(r.location, r.week): r[3:] for r in series.weekly_doubling_time(spark, data).collect()}
    assert got["Betaland", 1] == (DAYS[6], 30.0, DAYS[3], 3) and got["Betaland", 4] == (DAYS[27], 135.0, DAYS[13], 14)
    assert len(got) == 12
