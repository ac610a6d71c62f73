"""Note patterns, stored sketches and country suggestions against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, prod

import pytest

from trendlens.operators.spelling import nearest_names
from trendlens.plans import feeds, series, sketches
from trendlens.sources.tables import countries, country_aliases


def distance(a, b):
    """Least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(text, names, most):
    fold = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    near = ((distance(fold(text), fold(name)), code.encode(), name.encode()) for name, code in names if abs(len(name) - len(text)) <= most)
    found = min(near, default=(most + 1,))
    return (found[2].decode(), found[1].decode(), found[0]) if found[0] <= most else (None, None, None)


def test_nearest_names(spark):
    names = [("Alphaland", "AA"), ("Alphalund", "AB"), ("Alphalund", "AC"), ("Bé", "BB"), ("Cc", "CC"), ("😀😀😀😀", "DD")]
    texts = ["ALPHALAND", "alphlnd", "Alphalxnd", "be", "BÉ", "", "x", "ccccc", "Alphaland  ", " lphalan", "😀😀", "Alphaland" * 3000]
    lookup = spark.createDataFrame(names, "suggestion STRING, country_code STRING")
    for most in (0, 1, 2):
        got = {r.country: tuple(r[1:]) for r in nearest_names(spark.createDataFrame([(t,) for t in texts], "country STRING"), lookup, most).collect()}
        assert got == {t: nearest(t, names, most) for t in texts}


def test_misspelt_countries(spark, sf001):
    names = [(r.country_name, r.country_code) for r in countries(spark, sf001).collect()] + [tuple(r) for r in country_aliases(spark, sf001).collect()]
    unresolved = [r.country for r in series.resolve_country_names(spark, sf001).where("country_code IS NULL").collect()]
    got = {r.country: tuple(r[1:]) for r in series.misspelt_countries(spark, sf001).collect()}
    assert got == {t: nearest(t, names, 2) for t in unresolved}


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_note_patterns(spark, sf001, share):
    notes = [{c for c in (r.note_en or "").split(";") if c} for r in feeds.daily_rows(spark, sf001).select("note_en").collect()]
    notes = [n for n in notes if n]
    sets = Counter(s for n in notes for size in range(1, len(n) + 1) for s in combinations(sorted(n, key=str.encode), size))
    want = {s: (n, n / len(notes) / prod(sets[c,] / len(notes) for c in s)) for s, n in sets.items() if len(s) > 1 and n >= max(2, share * len(notes))}
    got = {tuple(r.codes): (r.notes, r.lift) for r in feeds.note_patterns(spark, sf001, share).collect()}
    assert got.keys() == want.keys() and all(got[s][0] == want[s][0] and got[s][1] == pytest.approx(want[s][1]) for s in want)


def test_sketches_answer_date_ranges(spark, sf001, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCH_SIZE", 400)  # small enough for the longest ranges to be approximate
    days = defaultdict(list)
    for r in feeds.increments_with_continent(spark, sf001).select("continent", "report_date", "inc_total_cases").collect():
        days[r.continent, r.report_date].append(r.inc_total_cases)
    got = sketches.stored_increment_sketches(spark, sf001).collect()
    assert len(got) == 3 * len(days)
    for r in got:
        values = sorted(v for (continent, day), part in days.items() if continent == r.continent and 0 <= (r.last_date - day).days < r.days for v in part)
        assert r.n == len(values)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and ranks[0] - 0.01 * r.n <= ceil(q * r.n) <= ranks[-1] + 0.01 * r.n
