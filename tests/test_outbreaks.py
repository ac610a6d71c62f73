"""Repaired counters, alerts and waves against plain Python in exact fractions."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction as Q

import pytest

from trendlens.operators.monotone import pooled
from trendlens.plans import outbreaks
from trendlens.plans.feeds import daily_rows

DAY = dt.timedelta(days=1)


def closest_never_falling(values):
    """The greatest, over all starts, of the least mean up to any end."""
    n, sums = len(values), [0]
    for v in values:
        sums.append(sums[-1] + v)
    best = [Q(min(values, default=0))] * n
    for start in range(n):
        low = Q(max(values))
        for end in range(n, start, -1):
            low = min(low, Q(sums[end] - sums[start], end - start))
            best[end - 1] = max(best[end - 1], low)
    return best


@pytest.fixture(scope="module")
def new_cases(spark, sf001):
    """Exact new cases of each feed and date, and each feed's country."""
    feeds = defaultdict(dict)
    for r in daily_rows(spark, sf001).select("file", "report_date", "total_cases", "country").collect():
        feeds[r.file][r.report_date] = (r.total_cases, r.country)
    new, country = {}, {}
    for file, days in feeds.items():
        dates = sorted(days)
        country[file] = days[dates[-1]][1]
        total = dict(zip(dates, closest_never_falling([days[d][0] for d in dates])))
        new[file] = {a + i * DAY: (total[b] - total[a]) / (b - a).days for a, b in zip(dates, dates[1:]) for i in range(1, (b - a).days + 1)}
    return new, country


def test_pooling_matches_the_closed_form():
    for values in ([], [5], [3, 1, 2], [1, 2, 3], [9, 9, 0, 0, 5, 4, 4, 10], [4, 3, 2, 1], [0, 10**17, 10**17 - 1]):
        assert pooled(values) == [float(v) for v in closest_never_falling(values)]


def test_alerts(spark, sf001, new_cases):
    want = {}
    for file, days in new_cases[0].items():
        for d, n in days.items():
            level = [days.get(d - i * DAY) for i in range(3, 10)]
            if None in level or days.get(d - DAY) is None:
                continue
            mean = sum(level) / 7
            if n >= 5 and n > mean and (n - mean) ** 2 > 9 * sum((x - mean) ** 2 for x in level) / 6:
                want[file, d] = (float(n), float(mean))
    got = {(r.file, r.report_date): (r.new_cases, r.expected) for r in outbreaks.outbreak_alerts(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def exact_waves(days):
    """Waves of ordered dates and values, looked up from their definition at every date."""
    out, since, at = [], 0, 0
    while at < len(days):
        value = days[at][1]
        if value >= 100 and value >= 2 * min(v for _, v in days[since : at + 1]):
            end = next((i for i in range(at, len(days)) if days[i][1] <= max(v for _, v in days[at : i + 1]) / 2), None)
            part = days[at : len(days) if end is None else end + 1]
            top = max(v for _, v in part)
            out.append((days[at][0], next(d for d, v in part if v == top), float(top), None if end is None else days[end][0]))
            if end is None:
                break
            since = at = end
        at += 1
    return out


def test_waves(spark, sf001, new_cases):
    new, country = new_cases
    national = defaultdict(lambda: defaultdict(Q))
    for file, days in new.items():
        for d, n in days.items():
            national[country[file]][d] += n
    want = set()
    for name, days in national.items():
        first, last = min(days), max(days)
        dates = [first + i * DAY for i in range(6, (last - first).days + 1)]
        sums = [(d, sum(days.get(d - i * DAY, 0) for i in range(7))) for d in dates]
        want |= {(name, number, *wave) for number, wave in enumerate(exact_waves(sums), 1)}
    got = outbreaks.epidemic_waves(spark, sf001).collect()
    key = lambda rows: sorted((r[0], r[1], r[2], r[3], round(r[4], 5), str(r[5])) for r in rows)
    assert key(got) == key(want) and want


def test_wave_rules():
    values = [50, 99, 100, 300, 301, 301, 151, 150.5, 150, 299, 300, 140, 280]
    assert list(outbreaks.waves(enumerate(values))) == [(2, 4, 301, 7), (10, 10, 300, 11), (12, 12, 280, None)]
    assert list(outbreaks.waves(enumerate([500, 400, 250, 499]))) == []
