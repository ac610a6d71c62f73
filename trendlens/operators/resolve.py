"""Resolution of free-text country strings to country codes and continents.

For a string s: an alias equal to s replaces it by the alias's code; then the
countries are matched in priority order: code equal to s, else name equal to
s, else name containing s.  Within the deciding level the lowest code wins.

All matching is by equi-join.  Containment is turned into equality against a
table of every substring of every country name; that table and the lookups
are derived from the fixed-size countries and aliases tables, so they are
broadcast, and the strings being resolved (which grow with the data) are
never paired with every country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import fixed_lookup
from trendlens.sources.lookup import continent_label

PRIORITY_CODE = 1
PRIORITY_NAME = 2
PRIORITY_SUBSTRING = 3


def alias_resolution(strings: DataFrame, aliases: DataFrame) -> DataFrame:
    """``country, resolved``: the alias's code when the string is an alias, else the string."""
    a = aliases.select(F.col("alias").alias("country"), F.col("country_code").alias("_alias_code"))
    out = strings.join(fixed_lookup(a), "country", "left")
    return out.select("country", F.coalesce(F.col("_alias_code"), F.col("country")).alias("resolved"))


def name_substrings(countries: DataFrame) -> DataFrame:
    """``countries`` once for every distinct substring of the country's name, in ``substring``."""
    c = countries.where(F.length("country_name") > 0)
    starts = c.select("*", F.explode(F.sequence(F.lit(1), F.length("country_name"))).alias("_start"))
    subs = starts.select("*", F.explode(F.sequence(F.lit(1), F.length("country_name") - F.col("_start") + 1)).alias("_len"))
    return subs.withColumn("substring", F.substring(F.col("country_name"), F.col("_start"), F.col("_len"))).drop(
        "_start", "_len").distinct()


def country_matches(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """``country, country_code, continent`` for every string that names a country.

    One row per string; its size is fixed by the two lookup tables.
    """
    target = F.struct("_p", "country_code", continent_label(F.col("continent_code")).alias("continent")).alias("target")
    found = [rows.withColumn("_p", F.lit(priority)).select(F.col(name).alias("country"), target) for rows, name, priority in [
        (countries, "country_code", PRIORITY_CODE), (countries, "country_name", PRIORITY_NAME),
        (name_substrings(countries), "substring", PRIORITY_SUBSTRING)]]
    plain = found[0].unionByName(found[1]).unionByName(found[2])
    replaced = aliases.select("alias", F.col("country_code").alias("country"))
    aliased = replaced.join(plain, "country").select(F.col("alias").alias("country"), "target")
    rest = plain.join(aliases.select(F.col("alias").alias("country")), "country", "left_anti")
    best = rest.unionByName(aliased).groupBy("country").agg(F.min("target").alias("target"))
    return best.select("country", "target.country_code", "target.continent")


def resolve_rows(rows: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``continent`` to rows with a ``country`` string; null where it names no country.

    The rows stay where they are: the matches are broadcast.
    """
    return rows.join(fixed_lookup(country_matches(countries, aliases)), "country", "left")


def resolve_strings(strings: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """``country, country_code, continent`` for each distinct string in ``strings.country``."""
    return resolve_rows(strings.select("country").distinct(), countries, aliases)


def display_names(strings: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, display_name``: the country name when the string is exactly a code."""
    names = countries.select(F.col("country_code").alias("country"), F.col("country_name").alias("_name"))
    out = strings.select("country").distinct().join(fixed_lookup(names), "country", "left")
    return out.select("country", F.coalesce(F.col("_name"), F.col("country")).alias("display_name"))
