"""Reference SQL for DuckDB, one file per job in ``sql/``.

Each job's file holds its final SELECT; it is preceded by the shared CTEs of
``feed_base.sql`` or ``series_base.sql``, which restate parsing, validation
and daily-row selection in plain SQL over the input tables registered as
views under their own names.  Tests run both sides and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("trendlens.plans") / "sql"
BASES = ("feed_base", "series_base")


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    out = {}
    for entry in sorted(_SQL.iterdir()):
        name = entry.name.removesuffix(".sql")
        if not entry.name.endswith(".sql") or name in BASES:
            continue
        text = entry.read_text()
        first, _, body = text.partition("\n")
        base = "series_base" if "series_base.sql" in first else "feed_base"
        stripped = body.lstrip()
        if stripped.upper().startswith("WITH "):
            # The job's own CTEs continue the base's WITH list.
            body = ", " + stripped[5:]
        out[name] = _read(base) + "\n" + first + "\n" + body
    return out
