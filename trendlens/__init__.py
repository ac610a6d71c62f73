"""trendlens: Spark jobs for daily cumulative epidemic counters.

The library reads raw daily report feeds and wide cumulative series text,
validates and deduplicates them, and derives daily increments, weekly means,
least-squares growth trends and continent statistics, all as DataFrame plans
that Catalyst optimises and Spark distributes.

Layout:
    sources/    readers, line parsers, validation, quarantine, sinks
    functions/  Column-level helpers (ISO weeks, CSV fields, number format)
    operators/  DataFrame -> DataFrame building blocks (increments, trends, stats)
    plans/      end-to-end jobs taking a data folder and writing reports
    streaming/  Structured Streaming ingestion of the report feeds
"""

__version__ = "0.1.0"
