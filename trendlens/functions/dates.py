"""Calendar keys: ISO-8601 weeks and the series header's day labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day labels of the wide series header, month/day/two-digit year (2000 + yy).
HEADER_LABEL_FORMAT = "M/d/yy"


def iso_year(date: Column) -> Column:
    """ISO-8601 week-numbering year (2030-12-30 belongs to 2031)."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(date).cast("int")


def week_start(date: Column) -> Column:
    """Monday of the ISO week holding ``date``."""
    return F.to_date(F.date_trunc("week", date))


def with_iso_week(df, date_col: str = "date"):
    """Add ``iso_year`` and ``week`` columns for ``date_col``."""
    d = F.col(date_col)
    return df.withColumn("iso_year", iso_year(d)).withColumn("week", iso_week(d))


def label_to_date(label: Column) -> Column:
    """Parse a header label such as ``12/30/30``; an unparseable label raises."""
    parsed = F.call_function("try_to_date", label, F.lit(HEADER_LABEL_FORMAT))
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable day label in series header: "), label)).cast("date"))


def labels_to_dates(labels: Column) -> Column:
    """Apply :func:`label_to_date` to every element of an array of labels."""
    return F.transform(labels, label_to_date)
