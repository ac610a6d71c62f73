"""Nearest names of misspelt strings, found through what is left after deleting characters.

Two texts within d edits of each other become equal once up to d characters are
deleted from each.  So a join on these remains finds all candidates, and only
they are compared; a string never meets every name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import fixed_lookup


def folded(text: Column) -> Column:
    """A-Z as a-z, everything else as written."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def remains(text: Column, most: int) -> Column:
    """All distinct texts that deleting up to ``most`` characters leaves."""
    without = lambda t, i: F.concat(F.left(t, i - 1), F.substr(t, i + 1))
    shorter = lambda t: F.when(F.length(t) > 0, F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: without(t, i))).otherwise(F.array().cast("array<string>"))
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, shorter))))
    return found


def nearest_names(strings: DataFrame, names: DataFrame, max_distance: int = 2) -> DataFrame:
    """``country, suggestion, country_code, distance`` for each string in ``strings.country``.

    ``names`` (``suggestion, country_code``) is a lookup of fixed size.  Ties go
    to the lowest code, then to the lowest name; without a name within
    ``max_distance`` the last three are null.
    """
    longest = names.agg(F.coalesce(F.max(F.length("suggestion")), F.lit(0))).first()[0]
    near = strings.where(F.length("country") <= longest + max_distance)
    near = near.select("country", F.explode(remains(folded(F.col("country")), max_distance)).alias("rest"))
    index = names.select("suggestion", "country_code", F.explode(remains(folded(F.col("suggestion")), max_distance)).alias("rest"))
    pairs = near.join(fixed_lookup(index), "rest").select("country", "suggestion", "country_code").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein(folded(F.col("country")), folded(F.col("suggestion"))))
    best = pairs.where(F.col("distance") <= max_distance).groupBy("country").agg(F.min(F.struct("distance", "country_code", "suggestion")).alias("best"))
    return strings.join(best, "country", "left").select("country", "best.suggestion", "best.country_code", "best.distance")
