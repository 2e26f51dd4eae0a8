"""Plain SQL statements of the reports, as an independent check of the Spark plans.

Each ``sql/<report>.sql`` file states a report's result in standard SQL over
the stored tables (registered as views under their table names), with the
default report parameters.  The test suite runs them on DuckDB and compares
with the Spark result; they are not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
