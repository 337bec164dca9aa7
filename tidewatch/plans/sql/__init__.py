"""DuckDB SQL stating what the standard runs return, one file per query.

Each ``<query>.sql`` file reads the stored tables as views named after them.
Tests compare the Spark result of a query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql() -> dict[str, str]:
    """Query name -> SQL text for every .sql file in this folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
