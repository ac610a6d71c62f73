"""End-to-end jobs.  Each job takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs that
produce reports or tables also write them under an output folder."""
