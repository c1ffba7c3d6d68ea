"""DuckDB SQL stating what some jobs return, over the tables registered as views by name.

Each ``<job>.sql`` file in this folder is an independent statement of one job's result, used to
check the Spark job against the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def job_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
