"""Expected results of the reports, stated as DuckDB SQL over the raw tables.

Each report with a fixed result has a ``sql/<report>.sql`` body. It runs
after the shared CTEs of ``sql/clean_tables.sql``, which restate the ingest
rules (cleaned videos, audience, current daily rows, the bands) in plain
SQL, independently of the Spark code. Tests compare each report with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED_CTES = "clean_tables"


def expected_sql(name: str) -> str:
    """The complete DuckDB query stating the rows of report ``name``."""
    shared = (SQL_DIR / f"{SHARED_CTES}.sql").read_text(encoding="utf-8").rstrip()
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return f"WITH\n{shared}\n{body}\n"


def expected_names() -> list[str]:
    """Reports that have an expected-result query."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_CTES)
