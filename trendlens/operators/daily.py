"""Day-to-day operators on long tables unique on (keys, date).

Forward increments credit ``m(d+1) - m(d)`` to day ``d`` and give 0 when the
next calendar day is absent, so a gap never borrows the difference to a later
day.  They use a window with a one-day range frame ordered by the day number,
not ``lead``: ``lead`` would jump over a gap.

Windows here are partitioned by a series key over rows that are already one
per (key, day), so each window partition holds at most one row per calendar
day of that series, however many raw lines fed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day_window(keys: Sequence[str], date: str):
    return Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))


def next_day_values(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str],
                    prefix: str = "next_") -> DataFrame:
    """Add ``next_<col>`` from the same key's row dated ``date + 1`` and ``_has_next``.

    The day number is a column of its own, so that all values share one window and one sort.
    """
    w = Window.partitionBy(*keys).orderBy("_day_number").rangeBetween(1, 1)
    following = {"_has_next": F.count(F.lit(1)).over(w) > 0} | {f"{prefix}{c}": F.first(F.col(c)).over(w) for c in cols}
    return df.withColumn("_day_number", F.unix_date(F.col(date))).withColumns(following).drop("_day_number")


def forward_increments(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str],
                       prefix: str = "inc_") -> DataFrame:
    """Add ``inc_<col> = col(d+1) - col(d)``, 0 when the key has no row for d+1.

    A null on either side of an existing pair gives a null increment.
    """
    out = next_day_values(df, keys, date, cols, prefix="_nx_")
    for c in cols:
        inc = F.when(F.col("_has_next"), F.col(f"_nx_{c}") - F.col(c)).otherwise(F.lit(0))
        out = out.withColumn(f"{prefix}{c}", inc.cast(df.schema[c].dataType)).drop(f"_nx_{c}")
    return out.drop("_has_next")


def next_day_join(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str],
                  prefix: str = "next_") -> DataFrame:
    """Left outer equi-join of each row with the same key's row of the next calendar day.

    The join key (keys, date) is unique, so no row is multiplied and no key is
    hot: rows spread over the shuffle by day as well as by series.
    """
    nxt = df.select(*keys, F.date_sub(F.col(date), 1).alias(date),
                    *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    return df.join(nxt, [*keys, date], "left")


def previous_present(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str],
                     prefix: str = "prev_") -> DataFrame:
    """Add the previous present day of the same key (across gaps) and its values."""
    w = _day_window(keys, date)
    out = df.withColumn(f"{prefix}{date}", F.lag(F.col(date)).over(w))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(F.col(c)).over(w))
    return out


def next_present_date(df: DataFrame, keys: Sequence[str], date: str, name: str = "next_date") -> DataFrame:
    """Add the key's next present date (across gaps)."""
    return df.withColumn(name, F.lead(F.col(date)).over(_day_window(keys, date)))


def drop_first_observation(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Drop each key's earliest dated row; row order in the input does not matter."""
    first = F.min(F.col(date)).over(Window.partitionBy(*keys))
    return df.withColumn("_first", first).where(F.col(date) > F.col("_first")).drop("_first")


def day_index(df: DataFrame, keys: Sequence[str], date: str, name: str = "day_index") -> DataFrame:
    """Days from the key's earliest date (0 on it; gaps leave gaps in the numbering)."""
    first = F.min(F.col(date)).over(Window.partitionBy(*keys))
    return df.withColumn(name, F.datediff(F.col(date), first).cast("int"))


def trailing_mean(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str], days: int) -> tuple[Column, list[Column]]:
    """Count and means over rows dated from ``date - (days-1)`` to ``date``."""
    w = _day_window(keys, date).rangeBetween(-(days - 1), 0)
    return F.count(F.lit(1)).over(w), [F.avg(F.col(c)).over(w) for c in cols]
