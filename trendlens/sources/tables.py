"""Readers for the input tables, each with an explicit schema.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Only the columns a plan uses are read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "report_lines": "file STRING, line_no INT, received_at TIMESTAMP_NTZ, line STRING",
    "series_lines": "file STRING, line_no INT, line STRING",
    "countries": "country_code STRING, country_code3 STRING, country_name STRING, continent_code STRING",
    "country_aliases": "alias STRING, country_code STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_lines")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_aliases")
