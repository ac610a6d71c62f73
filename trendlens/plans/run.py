"""Command-line entry point: run the reports from an input folder to an output folder.

    spark-submit --py-files trendlens.zip trendlens/plans/run.py --data <tables> --out <output> [--report weekly_mean|top_trend]
    python -m trendlens.plans.run --data <tables> --out <output>
    python -m trendlens.plans.run --data <tables> --feeds <text files> --series <text files> --out <output>

Run once per report (``--report``) to give each report its own application,
or without it to run both in one session.
"""

from __future__ import annotations

import argparse

from trendlens.plans.reports import run_reports
from trendlens.session import build_session
from trendlens.sources.files import import_text_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--feeds", help="folder of feed text files to read instead of the report_lines table")
    parser.add_argument("--series", help="folder of series text files to read instead of the series_lines table")
    parser.add_argument("--out", required=True, help="output folder; earlier output is replaced")
    parser.add_argument("--report", choices=["weekly_mean", "top_trend"], action="append")
    parser.add_argument("--k", type=int, default=100, help="number of steepest locations kept")
    args = parser.parse_args(argv)
    spark = build_session("trendlens-reports")
    reports = tuple(args.report or ("weekly_mean", "top_trend"))
    data, files = args.data, {"weekly_mean": args.feeds, "top_trend": args.series}
    if any(files.values()):
        if not all(files[report] for report in reports):
            parser.error("give a folder of text files for each report that runs")
        data = import_text_files(spark, args.data, args.out, args.feeds, args.series)
    result = run_reports(spark, data, args.out, reports, args.k)
    for row in result.groupBy("report").count().collect():
        print(f"{row['report']}: {row['count']} lines")


if __name__ == "__main__":
    main()
