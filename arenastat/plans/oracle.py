"""DuckDB SQL stating what each batch job returns, kept beside the jobs as ``sql/<job>.sql``.

The statements read the telemetry tables as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
