"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes a query's result over the input
tables registered as views under their own names.  The SQL is written for
DuckDB and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
