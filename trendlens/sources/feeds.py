"""Daily report feeds: cleaning, header detection, validation and parsing.

Each ``report_lines`` row is one text line of a feed file.  Line 0 of every
file is its header, and a line whose cleaned text equals the cleaned line 0 of
its file is a header too.  Every other line is either a valid data line (16
fields, a real ``yyyy-MM-ddTHH:mm:ss`` time, integer counters) or quarantined
with the first rule it breaks.

Scale: validation is a narrow projection of each line.  Header detection does
not shuffle the valid lines: a valid line can only be a header when its file's
line 0 itself passes validation.  That set is looked up first; it is normally
empty, and then no join is needed.  Only invalid lines, a small share, are
matched against the per-file headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.operators.joins import BROADCAST_BYTES, measure

# Field names of a data line, in order.
FEED_FIELDS = [
    "report_time", "country", "hospitalized_with_symptoms", "intensive_care",
    "total_hospitalized", "home_isolation", "total_positive", "change_total_positive",
    "new_positive", "recovered", "deaths", "total_cases", "swabs", "people_tested",
    "note_local", "note_en",
]
# The twelve integer counters (fields 2-13); people_tested may be empty.
COUNTERS = FEED_FIELDS[2:14]
# Counters that only grow, apart from revisions.
CUMULATIVE = ["recovered", "deaths", "total_cases", "swabs", "people_tested"]

PARSED_COLUMNS = ["file", "line_no", "received_at", "report_time", "report_date", "country",
                  *COUNTERS, "note_local", "note_en"]
DAILY_COLUMNS = [*PARSED_COLUMNS, "versions"]

REASON_EMPTY = "empty"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


# Report time: a date of shape yyyy-MM-dd and a time of day within its ranges.
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# A valid data line matched on the raw text: an optional leading quote, the
# report time, the country, eleven integers, an optional integer and two
# notes.  The last note absorbs the optional closing quote and carriage return
# that cleaning would strip, so a match is validity of the cleaned line apart
# from the calendar date.  The fast form allows up to 18 digits, which always
# fit a BIGINT; longer numbers take the slow form and are cast one by one.
_LINE_FAST = r'^"?' + _TIME + r",[^,]*(,-?[0-9]{1,18}){11},(-?[0-9]{1,18})?,[^,]*,[^,]*\z"
_LINE_SLOW = r'^"?' + _TIME + r",[^,]*(,-?[0-9]+){11},(-?[0-9]+)?,[^,]*,[^,]*\z"


def _number(i: int) -> Column:
    return F.col(f"_n{i}")


def _clean_fields(line: Column) -> Column:
    return F.split(F.coalesce(T.clean_feed_line(line), F.lit("")), ",", -1)


def _real_date(date_text: Column) -> Column:
    """The yyyy-MM-dd text names a real calendar day (no February 30, no day 32)."""
    return date_text.try_cast("date").isNotNull()


def is_valid_line(line: Column) -> Column:
    """True for a valid data line, decided on the raw line in one pass.

    One anchored regular expression checks the field count, the time and the
    counters; the date must be a real calendar day.  Only a line with a
    number of 19 digits or more has its counters cast to check their range.
    """
    start = F.when(line.startswith('"'), F.lit(2)).otherwise(F.lit(1))
    # The range test sits inside a higher-order function under CASE, so the
    # field split runs only for lines the fast form rejects (common-subexpression
    # elimination does not look inside it and hoist the split for every line).
    out_of_range = F.exists(F.slice(_clean_fields(line), 3, 12),
                            lambda x: (x != "") & x.try_cast("bigint").isNull())
    shape_ok = F.when(line.rlike(_LINE_FAST), F.lit(True)).otherwise(line.rlike(_LINE_SLOW) & ~out_of_range)
    return shape_ok & _real_date(line.substr(start, F.lit(10)))


def with_validation(lines: DataFrame) -> DataFrame:
    """Add ``text`` (cleaned line), ``_fields``, the counter values and ``reason`` (null when valid).

    ``reason`` is the first rule broken; it is null exactly when
    :func:`is_valid_line` holds.  Jobs filter on that cheap predicate first and
    compute reasons only for the lines it rejects.
    """
    df = lines.withColumn("text", F.coalesce(T.clean_feed_line(F.col("line")), F.lit("")))
    df = df.withColumn("_fields", F.split(F.col("text"), ",", -1))
    df = df.withColumns({f"_n{i}": _field(i).try_cast("bigint") for i in range(2, 14)})
    f0 = _field(0)
    date_ok = f0.rlike("^" + _TIME + r"\z") & _real_date(f0.substr(1, 10))
    numbers_ok = F.col("text").rlike(_NUMBERS_SHAPE)
    for i in range(2, 13):
        numbers_ok = numbers_ok & _number(i).isNotNull()
    numbers_ok = numbers_ok & ((_field(13) == "") | _number(13).isNotNull())
    reason = (F.when(F.col("text") == "", F.lit(REASON_EMPTY))
              .when(F.size("_fields") != len(FEED_FIELDS), F.lit(REASON_FIELD_COUNT))
              .when(~date_ok, F.lit(REASON_BAD_DATE))
              .when(~numbers_ok, F.lit(REASON_BAD_NUMBER)))
    return df.withColumn("reason", reason)


# Given 16 fields: fields 2-12 are integers and field 13 is empty or an integer.
_NUMBERS_SHAPE = r"^[^,]*,[^,]*(,-?[0-9]+){11},(-?[0-9]+)?,[^,]*,[^,]*\z"


def _parsed_valid(lines: DataFrame) -> DataFrame:
    """Valid lines with ``text``, ``_fields`` and counter values, reason null."""
    return _split_valid(lines.where(is_valid_line(F.col("line"))))


def _split_valid(valid: DataFrame) -> DataFrame:
    df = valid.withColumn("text", T.clean_feed_line(F.col("line")))
    df = df.withColumn("_fields", F.split(F.col("text"), ",", -1))
    # Only the last counter may be empty, and mostly is: casting an empty text takes longer than all other fields together.
    counters = {f"_n{i}": _field(i).try_cast("bigint") for i in range(2, 13)}
    df = df.withColumns(counters | {"_n13": F.when(_field(13) != "", _field(13).try_cast("bigint"))})
    return df.withColumn("reason", F.lit(None).cast("string"))


def _typed(df: DataFrame, *others: str) -> DataFrame:
    """Typed columns, then ``others``; only rows with a null ``reason`` carry a report time."""
    valid = F.col("reason").isNull()
    report_time = F.when(valid, _field(0).try_cast("timestamp_ntz"))
    cols = [F.col("file"), F.col("line_no"), F.col("received_at"),
            report_time.alias("report_time"), F.to_date(report_time).alias("report_date"),
            _field(1).alias("country")]
    cols += [_number(i).alias(name) for i, name in enumerate(COUNTERS, start=2)]
    cols += [T.empty_to_null(_field(14)).alias("note_local"), T.empty_to_null(_field(15)).alias("note_en")]
    return df.select(*cols, *others)


def feed_headers(lines: DataFrame) -> DataFrame:
    """Cleaned text of line 0 of every file: ``file, text``."""
    return lines.where(F.col("line_no") == 0).select("file", T.clean_feed_line(F.col("line")).alias("text"))


def _valid_looking_headers(lines: DataFrame) -> DataFrame:
    heads = lines.where((F.col("line_no") == 0) & is_valid_line(F.col("line")))
    return heads.select("file", T.clean_feed_line(F.col("line")).alias("text")).distinct()


def _valid_looking_headers_of(headers: DataFrame) -> DataFrame:
    """Header texts (``file, text``) that would pass validation as data lines."""
    return headers.where(is_valid_line(F.col("text"))).select("file", "text").distinct()


def parse_report_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Typed rows of every valid data line; repeats and corrections are kept.

    ``headers`` (``file, text``) gives the cleaned line 0 of each file when it
    is not among ``lines`` (incremental loads); by default it is taken from them.
    """
    return _typed(_valid_data(lines, headers))


def _odd_headers(lines: DataFrame, headers: DataFrame | None) -> DataFrame | None:
    """Size-checked headers that pass validation as data; None when there are none, as in most feeds."""
    odd = _valid_looking_headers(lines) if headers is None else _valid_looking_headers_of(headers)
    rows, size = measure(odd)
    if not rows:
        return None
    return F.broadcast(odd) if size <= BROADCAST_BYTES else odd


def _valid_data(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Valid lines that aren't copies of their file's header."""
    valid, odd = _parsed_valid(lines), _odd_headers(lines, headers)
    return valid if odd is None else valid.join(odd, ["file", "text"], "left_anti")


def invalid_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Lines failing validation, with ``is_header`` set for header copies."""
    bad = with_validation(lines.where(~is_valid_line(F.col("line"))))
    heads = (feed_headers(lines) if headers is None else headers).select("file", "text").distinct()
    heads = heads.withColumn("_is_header", F.lit(True))
    bad = bad.join(heads, ["file", "text"], "left")
    return bad.withColumn("is_header", F.coalesce(F.col("_is_header"), F.lit(False))).drop("_is_header")


def quarantine_report_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-header line that is not valid, with the first rule it breaks."""
    return (invalid_lines(lines, headers).where(~F.col("is_header"))
            .select("file", "line_no", "line", "reason"))


def lines_apart(lines: DataFrame) -> DataFrame:
    """Lines 0 and invalid lines with the number of ``copies`` of each, found in one pass.

    All other lines of a file share one row with no ``copies``, so that every file is named.
    """
    apart = F.coalesce((F.col("line_no") == 0) | ~is_valid_line(F.col("line")), F.lit(False))
    rows = lines.select("file", apart.alias("_apart"), *[F.when(apart, F.col(c)).alias(c) for c in ("line_no", "line")])
    return rows.groupBy("file", "line_no", "line").agg(F.count_if("_apart").alias("copies"))


def with_copies(apart: DataFrame) -> DataFrame:
    """The lines set apart by :func:`lines_apart`, each as often as it was sent."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
    return apart.select("file", "line_no", "line", copies).drop("_copy")


def non_header_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, text, reason`` of every line that is not a header."""
    valid = _valid_data(lines)
    bad = invalid_lines(lines).where(~F.col("is_header"))
    cols = ["file", "line_no", "text", "reason"]
    return valid.select(*cols).unionByName(bad.select(*cols))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: line counts by kind, distinct report days and their span.

    Each line is read and classified once.  Valid lines are counted by day and
    the few others by text, which also tells headers: copies of line 0.
    """
    valid = lines.withColumn("text", F.coalesce(T.clean_feed_line(F.col("line")), F.lit(""))).withColumn(
        "_valid", F.coalesce(is_valid_line(F.col("line")), F.lit(False)))
    odd = _odd_headers(lines, None)
    if odd is not None:
        valid = valid.join(odd.withColumn("_odd", F.lit(True)), ["file", "text"], "left").withColumn(
            "_valid", F.col("_valid") & F.col("_odd").isNull())
    day = F.when(F.col("_valid"), F.col("text").substr(1, 10).try_cast("date"))
    kinds = valid.select("file", "line_no", day.alias("day"), F.when(~F.col("_valid"), F.col("text")).alias("text"))
    kinds = kinds.groupBy("file", "day", "text").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    header = F.col("day").isNull() & (F.col("first") == 0)

    def total(kind):
        return F.sum(F.when(kind, F.col("n")).otherwise(0)).cast("int")

    return kinds.groupBy("file").agg(
        F.sum("n").cast("int").alias("lines"), total(header).alias("headers"), total(F.col("day").isNotNull()).alias("valid"),
        total(F.col("day").isNull() & ~header).alias("invalid"), F.count("day").cast("int").alias("days"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))


def merge_daily(table: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` daily rows into ``table``: the greater line_no wins, versions add up.

    Few days are in both, so rows are shuffled as they are: aggregating before the shuffle would only sort them
    once more.  A file has at most one row a day in each, so all rows of one file can meet.
    """
    both = table.select(*DAILY_COLUMNS).unionByName(delta.select(*DAILY_COLUMNS)).repartition("file")
    row = F.struct(*[c for c in PARSED_COLUMNS if c not in ("file", "report_date")])
    days = both.groupBy(F.xxhash64("file").alias("_hash"), "file", "report_date").agg(
        F.max_by(row, "line_no").alias("_r"), F.sum("versions").cast("int").alias("versions"))
    return days.select("file", "report_date", "_r.*", "versions").select(*DAILY_COLUMNS)


def merge_daily_values(table: DataFrame, delta: DataFrame) -> DataFrame:
    """The rows of ``merge_daily``, for jobs that use a few of their columns."""
    both = table.select(*DAILY_COLUMNS).unionByName(delta.select(*DAILY_COLUMNS))
    return _latest_lines(both.repartition("file", "report_date"), F.sum("versions"))


def _latest_lines(rows: DataFrame, versions: Column) -> DataFrame:
    """The row with the greatest line_no of each file and day, with an aggregate per column: only the columns a job uses are shuffled."""
    latest = [F.max_by(c, "line_no").alias(c) for c in PARSED_COLUMNS if c not in ("file", "report_date", "line_no")]
    days = rows.groupBy("file", "report_date").agg(
        F.max("line_no").alias("line_no"), *latest, versions.cast("int").alias("versions"))
    return days.select(*PARSED_COLUMNS, "versions")


def daily_values(parsed: DataFrame) -> DataFrame:
    """The rows of ``daily_reports``, for jobs that use a few of their columns."""
    return _latest_lines(parsed, F.count(F.lit(1)))


def daily_reports_of(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``daily_reports`` of the valid lines among ``lines``, which are parsed once the latest of each day is known.

    A line is a fraction of the size of its parsed columns, so less is sorted and shuffled.  Files' names begin
    alike, so sorting by their hash first compares numbers instead of long texts.
    """
    start = F.when(F.col("line").startswith('"'), 2).otherwise(1)
    days = _valid_data(lines, headers).groupBy(F.xxhash64("file").alias("_hash"), "file", F.col("line").substr(start, F.lit(10)).alias("_day")).agg(
        F.max_by(F.struct("line_no", "received_at", "line"), "line_no").alias("_r"), F.count(F.lit(1)).cast("int").alias("versions"))
    return _typed(_split_valid(days.select("file", "_r.*", "versions")), "versions")


def daily_reports(parsed: DataFrame) -> DataFrame:
    """One row per (file, report_date): the valid line with the greatest line_no.

    ``versions`` counts the valid lines of that day.  The aggregation is
    partial (map-side), so a day sent many times never gathers in one task.
    """
    row = F.struct(*[F.col(c) for c in PARSED_COLUMNS])
    return (parsed.groupBy("file", "report_date")
            .agg(F.max_by(row, F.col("line_no")).alias("_r"), F.count(F.lit(1)).cast("int").alias("versions"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in PARSED_COLUMNS], "versions"))
