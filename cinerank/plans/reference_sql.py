"""Reference SQL for the jobs, written independently for DuckDB.

Each job with an exact answer has a ``sql/<job>.sql`` body that reads the raw
tables under their own names. The bodies share ``sql/_base.sql``, which restates
the line rules, clean ratings, titles and item statistics in SQL; a body either
starts with ``SELECT`` or continues the common table expressions with ``, name AS``.
The tests run both engines over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    base = (SQL_DIR / "_base.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    joiner = " " if body.startswith(",") else "\n"
    return f"WITH\n{base.strip()}{joiner}{body}\n"
