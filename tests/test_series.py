"""Series parsing, resolution and trends on small invented tables."""

import datetime as dt

from pyspark.sql import functions as F
from trendlens.operators.ranking import global_rank
from trendlens.operators.resolve import resolve_strings
from trendlens.sources import series as S
from trendlens.sources.lookup import continent_lookup


def series_df(spark, rows, file="snap.csv"):
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(rows)], "file STRING, line_no INT, line STRING")


def test_wide_lines_to_long(spark):
    # Made-up wide snapshot: quoted names, digit-only province, junk and a late revision.
    rows = [
        "Province/State,Country/Region,Lat,Long,1/6/24,1/7/24,1/8/24,1/9/24",
        "Hubei,China,1,1,100,120,140,160",
        ',"Korea, South",1,99,1,4,7,10',
        "17,Italy,1,1,0,,20,30",
        "junk,row",
        ",Kenya,1,1,,,,",
        ",Peru,1,1,1,2,x,4",
        ",Peru,1,1,1,2,3,4,5",
        "Province/State,Country/Region,Lat,Long,1/6/24,1/7/24,1/8/24,1/9/24",
        "Hubei,China,1,1,100,120,140,170",
    ]
    lines = series_df(spark, rows)
    long = {(r.location, r.date): r.value for r in S.series_long(lines).collect()}
    assert long[("Hubei,China", dt.date(2024, 1, 9))] == 170
    assert long[("Korea, South", dt.date(2024, 1, 6))] == 1
    assert ("Italy", dt.date(2024, 1, 7)) not in long and long[("Italy", dt.date(2024, 1, 8))] == 20
    q = {r.line_no: r.reason for r in S.quarantine_series_lines(lines).collect()}
    assert q == {4: "short", 5: "no_observations", 6: "bad_number", 7: "too_long"}
    header = S.series_header_dates(lines).where(F.col("label") == "1/6/24").first()
    assert (header.date, header.iso_year, header.week) == (dt.date(2024, 1, 6), 2024, 1)


def test_resolution_priority_and_na(spark):
    countries = spark.createDataFrame([
        ("AN", "ANT", "Netherlands Antilles", "NA"), ("CN", "CHN", "China", "AS"), ("IT", "ITA", "Italy", "EU"),
        ("NA", "NAM", "Namibia", "AF"), ("NL", "NLD", "Netherlands", "EU"), ("ZZ", "ZZZ", "Nowhere", "--"),
    ], "country_code STRING, country_code3 STRING, country_name STRING, continent_code STRING")
    aliases = spark.createDataFrame([("Holland", "NL")], "alias STRING, country_code STRING")
    strings = spark.createDataFrame([(s,) for s in ["Netherlands", "Nether", "NA", "italy", "Holland", "Nowhere"]],
                                    "country STRING")
    got = {r.country: (r.country_code, r.continent) for r in resolve_strings(strings, countries, aliases).collect()}
    assert got == {"Netherlands": ("NL", "EUROPA"), "Nether": ("AN", "AMERICA"), "NA": ("NA", "AFRICA"),
                   "italy": (None, None), "Holland": ("NL", "EUROPA"), "Nowhere": ("ZZ", None)}
    labels = {r.country_code: r.continent for r in continent_lookup(countries).collect()}
    assert labels["NA"] == "AFRICA" and labels["AN"] == "AMERICA" and labels["ZZ"] is None


def test_global_rank_matches_sorted_positions(spark):
    import random
    rnd = random.Random(5)
    rows = [(f"loc{i:04d}", float(rnd.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "location STRING, slope DOUBLE").repartition(7)
    got = {r.location: r.rank for r in global_rank(df, [F.col("slope").desc(), F.col("location").asc()]).collect()}
    want = {loc: i + 1 for i, (loc, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_iso_week_across_year_end(spark):
    from trendlens.functions.dates import iso_week, iso_year
    df = spark.createDataFrame([(dt.date(2030, 12, 30),), (dt.date(2021, 1, 1),)], "d DATE")
    got = [(r.y, r.w) for r in df.select(iso_year(F.col("d")).alias("y"), iso_week(F.col("d")).alias("w")).collect()]
    assert got == [(2031, 1), (2020, 53)]
