"""SQL statements of the queries for DuckDB, used to cross-check the Spark jobs.

Each `sql/<query>.sql` holds the query-specific part; it is appended to
`sql/warehouse.sql`, a chain of CTEs that rebuilds Silver and Gold from the
five raw tables (registered as views under their own names).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "warehouse"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The full DuckDB statement for query `name`."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    return (SQL_DIR / f"{PRELUDE}.sql").read_text() + "\n" + body
