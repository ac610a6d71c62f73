"""Wide cumulative series: header schema, validation, location keys, long rows.

Each ``series_lines`` row is one text line of a wide CSV snapshot.  Line 0 of
a file is its header: four identity fields (province, country, latitude,
longitude) and then one ``M/d/yy`` day label per column.  The header is the
schema: it fixes how many fields a line may have and which date each cell
belongs to.

Scale: the per-file headers are joined to the lines (broadcast when the
number of files is provably small, otherwise a shuffle join on ``file``
whose skewed partitions AQE splits).  The latest line per location is a
partial ``max_by`` aggregation, and the wide rows are exploded into long rows
only after that choice, so superseded lines are never unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.functions.dates import labels_to_dates
from trendlens.operators.joins import broadcast_if_small

FIRST_DAY_FIELD = 4  # 0-based position of the first day column

REASON_SHORT = "short"
REASON_TOO_LONG = "too_long"
REASON_BAD_NUMBER = "bad_number"
REASON_NO_OBSERVATIONS = "no_observations"


def _day_cells(fields):
    n = F.size(fields)
    return F.slice(fields, FIRST_DAY_FIELD + 1, F.greatest(n - FIRST_DAY_FIELD, F.lit(0)))


def series_headers(lines: DataFrame) -> DataFrame:
    """Per file: ``header_line``, ``header_n`` (field count) and ``header_labels``."""
    h = lines.where(F.col("line_no") == 0).select("file", F.col("line").alias("header_line"),
                                                   T.csv_fields(F.col("line")).alias("_hf"))
    return h.select("file", "header_line", F.size("_hf").alias("header_n"),
                    _day_cells(F.col("_hf")).alias("header_labels"))


def header_dates(lines: DataFrame) -> DataFrame:
    """Per file: ``header_dates``, the parsed day labels in column order."""
    return series_headers(lines).select("file", labels_to_dates(F.col("header_labels")).alias("header_dates"))


def series_header_dates(lines: DataFrame) -> DataFrame:
    """One row per distinct day label of any header: label, date, ISO week keys."""
    from trendlens.functions.dates import iso_week, iso_year, label_to_date
    labels = series_headers(lines).select(F.explode("header_labels").alias("label")).distinct()
    dated = labels.withColumn("date", label_to_date(F.col("label")))
    return dated.select("label", "date", iso_year(F.col("date")).alias("iso_year"), iso_week(F.col("date")).alias("week"))


def location_key(province, country):
    """Join province and country with ',', skipping nulls and all-digit parts."""
    def keep(c):
        return F.when(~T.is_all_digits(c), c)

    return F.concat_ws(",", keep(province), keep(country))


def header_table(lines: DataFrame) -> DataFrame:
    """Per file: header line, width and parsed day dates, marked for broadcast when few.

    One size check serves both uses (validating lines against the header and
    dating the cells); unused columns are pruned, so dates are parsed only
    where they are needed.
    """
    h = series_headers(lines).withColumn("header_dates", labels_to_dates(F.col("header_labels")))
    return broadcast_if_small(h.select("file", "header_line", "header_n", "header_dates"))


def classify_series_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Every line with ``is_header``, ``reason`` (null when valid) and parsed fields."""
    heads = (header_table(lines) if heads is None else heads).select("file", "header_line", "header_n")
    df = lines.join(heads, "file", "left")
    df = df.withColumn("_fields", T.csv_fields(F.coalesce(F.col("line"), F.lit(""))))
    cells = _day_cells(F.col("_fields"))
    n = F.size("_fields")
    bad_number = F.exists(cells, lambda c: (c != "") & ~T.is_decimal_text(c))
    no_obs = F.forall(cells, lambda c: c == "")
    reason = (F.when(n < FIRST_DAY_FIELD + 1, F.lit(REASON_SHORT))
              .when(n > F.col("header_n"), F.lit(REASON_TOO_LONG))
              .when(bad_number, F.lit(REASON_BAD_NUMBER))
              .when(no_obs, F.lit(REASON_NO_OBSERVATIONS)))
    province = T.empty_to_null(F.get(F.col("_fields"), 0))
    country = T.empty_to_null(F.get(F.col("_fields"), 1))
    return df.select(
        "file", "line_no", "line",
        F.coalesce(F.col("line") == F.col("header_line"), F.lit(False)).alias("is_header"),
        reason.alias("reason"),
        province.alias("province"), country.alias("country"),
        location_key(province, country).alias("location"),
        cells.alias("cells"),
    )


def valid_series_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    c = classify_series_lines(lines, heads)
    return c.where(~F.col("is_header") & F.col("reason").isNull())


def location_keys(lines: DataFrame) -> DataFrame:
    """Every valid non-header line with its location key."""
    return valid_series_lines(lines).select("file", "line_no", "province", "country", "location")


def quarantine_series_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line that is not valid, with the first rule it breaks."""
    c = classify_series_lines(lines)
    return c.where(~F.col("is_header") & F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def winning_lines(valid: DataFrame) -> DataFrame:
    """Per location, the valid line with the greatest (file, line_no)."""
    row = F.struct("file", "line_no", "province", "country", "cells")
    return (valid.groupBy("location")
            .agg(F.max_by(row, F.struct("file", "line_no")).alias("_w"))
            .select("location", "_w.file", "_w.line_no", "_w.province", "_w.country", "_w.cells"))


def series_long_from(winners: DataFrame, heads: DataFrame) -> DataFrame:
    """Unpivot winning lines into ``location, province, country, date, value``.

    ``heads`` carries ``file, header_dates`` (see :func:`header_table`).
    """
    df = winners.join(heads.select("file", "header_dates"), "file", "left")
    df = df.select("location", "province", "country", "header_dates",
                   F.posexplode("cells").alias("_pos", "_cell"))
    df = df.where(F.col("_cell") != "")
    return df.select("location", "province", "country",
                     F.get(F.col("header_dates"), F.col("_pos")).alias("date"),
                     F.col("_cell").cast("double").alias("value"))


def series_long(lines: DataFrame) -> DataFrame:
    """One row per (location, date) with a non-empty cell in the location's latest line."""
    heads = header_table(lines)
    return series_long_from(winning_lines(valid_series_lines(lines, heads)), heads)


def series_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, valid, invalid, superseded and winning locations."""
    c = classify_series_lines(lines)
    counts = c.groupBy("file").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sum(F.col("is_header").cast("int")).cast("int").alias("headers"),
        F.sum((~F.col("is_header") & F.col("reason").isNull()).cast("int")).cast("int").alias("valid"),
        F.sum((~F.col("is_header") & F.col("reason").isNotNull()).cast("int")).cast("int").alias("invalid"),
    )
    winners = winning_lines(c.where(~F.col("is_header") & F.col("reason").isNull()))
    won = winners.groupBy("file").agg(F.count(F.lit(1)).cast("int").alias("locations"))
    out = counts.join(won, "file", "left").fillna(0, ["locations"])
    out = out.withColumn("superseded", F.col("valid") - F.col("locations"))
    return out.select("file", "lines", "headers", "valid", "invalid", "superseded", "locations")
