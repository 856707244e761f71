"""DuckDB SQL stating what several jobs return, used to test them.

Each ``<name>.sql`` file computes one table or report over views named like
the raw tables (``exports``, ``watch_records``, ...) or like the loaded
tables (``watch_history``, ...). ``duckdb_sql`` inlines the loaded-table
statements a report needs, so the result runs over the raw tables alone.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
LOADED = ("watch_history", "search_history", "subscriptions", "comments")


def statement(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def loaded_tables_used(name: str) -> list[str]:
    body = statement(name)
    return [t for t in LOADED if t != name and re.search(rf"\b{t}\b", body)]


def runnable(name: str) -> bool:
    """True when every loaded table the statement reads has SQL of its own."""
    return all((HERE / f"{t}.sql").exists() for t in loaded_tables_used(name))


def duckdb_sql(name: str) -> str:
    """Full SQL of ``name`` over the raw tables."""
    body = statement(name)
    if name in LOADED:
        return body
    needed = loaded_tables_used(name)
    if not needed:
        return body
    ctes = ",\n".join(f"{t} AS (\n{statement(t)}\n)" for t in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
