"""The country lookup and the continent labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Continent code -> report label.  Any other code (such as "--") has no label.
CONTINENT_LABELS = {
    "NA": "AMERICA",
    "SA": "AMERICA",
    "AS": "ASIA",
    "EU": "EUROPA",
    "OC": "OCEANIA",
    "AN": "ANTARTIDE",
    "AF": "AFRICA",
}


def continent_label(code: Column) -> Column:
    """Report label of a continent code, null for codes without one."""
    mapping = F.create_map(*[F.lit(x) for kv in CONTINENT_LABELS.items() for x in kv])
    return F.try_element_at(mapping, code)


def continent_lookup(countries: DataFrame) -> DataFrame:
    """Countries with the label of their continent: ``country_code, country_name, continent_code, continent``."""
    return countries.select("country_code", "country_name", "continent_code",
                            continent_label(F.col("continent_code")).alias("continent"))
