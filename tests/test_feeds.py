"""Feed parsing, daily rows and increments on small invented tables."""

import datetime as dt

from pyspark.sql import functions as F

from trendlens.operators import daily as D
from trendlens.plans.feeds import downward_revisions, weekly_mean_increments_of
from trendlens.sources import feeds as S

HEADER = ("report_time,country,hospitalized_with_symptoms,intensive_care,total_hospitalized,home_isolation,"
          "total_positive,change_total_positive,new_positive,recovered,deaths,total_cases,swabs,people_tested,"
          "note_local,note_en")


def line(day, recovered, swabs, time="18:00:00", tested="", note=""):
    return f"{day}T{time},AAA,1,0,1,2,3,0,1,{recovered},0,{3 + recovered},{swabs},{tested},,{note}"


def lines_df(spark, rows, file="reports/aaa/feed_01.csv"):
    base = dt.datetime(2024, 1, 1, 20, 0, 0)
    data = [(file, i, base + dt.timedelta(hours=i), text) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, "file STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING")


def test_cleaning_headers_and_reasons(spark):
    # Made-up feed lines covering quoting, carriage returns and each invalid kind.
    rows = [
        f'"{HEADER}"',
        f'"{line("2024-01-05", 10, 100)}"',
        f'"{line("2024-01-06", 13, 150)}"\r',
        f'"{HEADER}"',                                  # repeated header
        line("2024-01-07", 19, 190),                    # unquoted
        '""',                                           # empty
        f'"{line("2024-02-30", 1, 1)}"',                # impossible date
        f'"{line("2024-01-32", 1, 1)}"',                # day 32
        '"2024-01-08T17:00:00,AAA,1,0,1,2,3,0,1,n.d.,0,3,5,,,"',  # bad number
        '"2024-01-08T17:00:00,AAA,1,0,1,2"',            # truncated
        '"2024-01-09T17:00:00,AAA,1,0,1,2,3,0,1,4,0,7,8,,,note, with comma"',  # extra field
        '"2024-01-10T17:00:00,AAA,1,0,1,2,3,0,1,4,0,7,99999999999999999999,,,"',  # overflow
    ]
    lines = lines_df(spark, rows)
    parsed = S.parse_report_lines(lines).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 4]
    assert parsed[0].report_date == dt.date(2024, 1, 5) and parsed[0].people_tested is None
    assert parsed[1].recovered == 13
    q = {r.line_no: r.reason for r in S.quarantine_report_lines(lines).collect()}
    assert q == {5: "empty", 6: "bad_date", 7: "bad_date", 8: "bad_number", 9: "field_count",
                 10: "field_count", 11: "bad_number"}


def test_daily_rows_latest_line_wins(spark):
    rows = [HEADER, line("2024-01-05", 10, 100), line("2024-01-06", 13, 150),
            line("2024-01-05", 11, 101, note="revised;x"), line("2024-01-05", 11, 101, note="revised;x")]
    daily = S.daily_reports(S.parse_report_lines(lines_df(spark, rows)))
    got = {r.report_date: (r.line_no, r.recovered, r.versions) for r in daily.collect()}
    assert got == {dt.date(2024, 1, 5): (4, 11, 3), dt.date(2024, 1, 6): (2, 13, 1)}


def test_latest_lines_are_parsed_after_the_shuffle(spark, capsys):
    # Made-up lines: a quoted correction, a repeated header and a line that breaks off.
    rows = [HEADER, line("2024-01-05", 10, 100), f'"{line("2024-01-05", 12, 102, tested="7", note="x")}"\r', HEADER,
            line("2024-01-06", 13, 150), "2024-01-07T18:00:00,AAA,1"]
    lines = lines_df(spark, rows)
    daily = S.daily_reports_of(lines)
    expected = S.daily_reports(S.parse_report_lines(lines))
    assert daily.schema == expected.schema
    assert sorted(daily.collect()) == sorted(expected.collect()) and daily.count() == 2
    daily.explain()
    plan = capsys.readouterr().out
    assert "as timestamp_ntz" in plan and "as timestamp_ntz" not in plan.split("Exchange")[-1]


def test_falling_counters_are_found_in_one_pass(spark, tmp_path, capsys):
    rows = [HEADER, line("2024-01-05", 10, 100), line("2024-01-07", 9, 90), line("2024-01-08", 9, 95)]
    lines_df(spark, rows).write.parquet(f"{tmp_path}/report_lines.parquet")
    found = downward_revisions(spark, str(tmp_path))
    found.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    days = dt.date(2024, 1, 7), dt.date(2024, 1, 5)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (days[0], "recovered", days[1], 10, 9), (days[0], "swabs", days[1], 100, 90), (days[0], "total_cases", days[1], 13, 12)]


def test_weekly_means_forward_gap_and_last_day(spark):
    rows = [HEADER] + [line(d, r, s) for d, r, s in [
        ("2024-01-05", 10, 100), ("2024-01-06", 13, 150), ("2024-01-07", 19, 190), ("2024-01-08", 20, 260),
        ("2024-01-09", 18, 300), ("2024-01-11", 30, 420), ("2024-01-12", 37, 425)]]
    daily = S.daily_reports(S.parse_report_lines(lines_df(spark, rows)))
    got = {(r.iso_year, r.week): (round(r.mean_recovered, 2), round(r.mean_swabs, 2))
           for r in weekly_mean_increments_of(daily).collect()}
    # week 1: 3, 6, 1 (Sunday to Monday belongs to week 1); week 2: -2, 0 (gap), 7, 0 (last day)
    assert got == {(2024, 1): (3.33, 53.33), (2024, 2): (1.25, 11.25)}


def test_row_order_does_not_matter(spark):
    rows = [HEADER] + [line(f"2024-01-{d:02d}", d * 3, d * 10) for d in range(1, 15)]
    a = weekly_mean_increments_of(S.daily_reports(S.parse_report_lines(lines_df(spark, rows))))
    shuffled = lines_df(spark, rows).repartition(5).orderBy(F.rand(3))
    b = weekly_mean_increments_of(S.daily_reports(S.parse_report_lines(shuffled)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_gap_free_increments_sum_to_last_minus_first(spark):
    df = spark.createDataFrame([("k", dt.date(2024, 1, 1) + dt.timedelta(days=i), (i * 7) % 5 + i * i)
                                for i in range(30)], "key STRING, date DATE, v BIGINT")
    inc = D.forward_increments(df, ["key"], "date", ["v"])
    total = inc.agg(F.sum("inc_v")).first()[0]
    values = [r.v for r in df.orderBy("date").collect()]
    assert total == values[-1] - values[0]


def test_forward_window_agrees_with_next_day_join(spark):
    days = [1, 2, 3, 5, 6, 9]
    df = spark.createDataFrame([("k", dt.date(2024, 3, d), d * d) for d in days], "key STRING, date DATE, v BIGINT")
    w = D.next_day_values(df, ["key"], "date", ["v"]).select("date", "next_v")
    j = D.next_day_join(df, ["key"], "date", ["v"]).select("date", "next_v")
    assert sorted(w.collect()) == sorted(j.collect())


def test_next_day_values_share_one_sort(spark, capsys):
    days = [("k", 1, 5, None), ("k", 2, 7, 3), ("k", 2, 7, 3), ("k", 4, 9, 8), (None, 1, 1, 1), (None, 2, 4, None), ("k", None, 2, 2)]
    rows = [(key, day and dt.date(2024, 3, day), a, b) for key, day, a, b in days]
    inc = D.forward_increments(spark.createDataFrame(rows, "key STRING, date DATE, a BIGINT, b BIGINT"), ["key"], "date", ["a", "b"])
    inc.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and plan.count("Window [") == 1
    found = [(r.key, r.date and r.date.day, r.inc_a, r.inc_b) for r in inc.collect()]
    assert sorted(found, key=str) == sorted([("k", 1, 2, None), ("k", 2, 0, 0), ("k", 2, 0, 0), ("k", 4, 0, 0), (None, 1, 3, None),
                                             (None, 2, 0, 0), ("k", None, 0, 0)], key=str)


def test_fast_validity_agrees_with_reasons(spark, sf01):
    from trendlens.sources.tables import report_lines
    lines = report_lines(spark, sf01)
    checked = S.with_validation(lines).withColumn("fast", S.is_valid_line(F.col("line")))
    disagree = checked.where(F.col("fast") != F.col("reason").isNull())
    assert disagree.count() == 0


def test_fast_validity_on_odd_lines(spark):
    # Made-up lines around the quoting and carriage-return rules.
    body = "2024-01-05T18:00:00,AAA,1,0,1,2,3,0,1,4,0,7,8,,,"
    cases = [body, f'"{body}"', f'"{body}"\r', f'{body}\r', f'""{body}"', f'"{body}\r"', f"{body}\r\r",
             body.replace("T18", "T24"), body.replace(",8,", ",9223372036854775807,"),
             body.replace(",8,", ",9223372036854775808,"), body + ",x", '"', ""]
    df = spark.createDataFrame([("f", i, None, c) for i, c in enumerate(cases)],
                               "file STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING")
    rows = S.with_validation(df).withColumn("fast", S.is_valid_line(F.col("line"))).orderBy("line_no").collect()
    assert [r.fast for r in rows] == [r.reason is None for r in rows]
    assert [r.fast for r in rows] == [True, True, True, True, False, True, True, False, True, False, False, False, False]
