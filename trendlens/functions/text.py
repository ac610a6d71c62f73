"""Line cleaning and field splitting for the raw text tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field per match once the line is prefixed with a comma: a comma, then
# a double-quoted field (doubled quotes escape a quote) or a run of characters
# without comma or quote.  Every match is non-empty, so no field is skipped.
CSV_FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,"]*)'

# Integers with an optional leading minus; decimals add an optional fraction.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def clean_feed_line(line: Column) -> Column:
    """Drop one trailing carriage return, then one leading and one trailing quote.

    The line is cut once: nested cuts would each repeat the ones inside them for every line.
    """
    before = F.when(line.startswith('"'), 1).otherwise(0)
    after = F.when(line.endswith('"\r'), 2).when(line.endswith("\r") | line.endswith('"'), 1).otherwise(0)
    return line.substr(before + 1, F.length(line) - before - after)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields (comma separator, ``""`` escapes)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'),
                         F.replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )



def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def is_all_digits(c: Column) -> Column:
    return c.rlike(DIGITS_PATTERN)


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)
