"""Reference SQL kept beside the operators.

Some jobs have a plain-SQL statement of what they return, written for DuckDB
over the raw tables registered as views under their own names (``hotels``,
``rooms``, ``customers``, ``bookings``, ``payments``). The statements are
brute-force restatements used to test the Spark plans; they are not used to
compute anything in the jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str | None:
    path = sql_files().get(name)
    return path.read_text(encoding="utf-8") if path else None


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text(encoding="utf-8") for name, path in sql_files().items()}
