"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes what the job of the same name returns,
over views named after the input tables. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

QUERIES: dict[str, str] = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
