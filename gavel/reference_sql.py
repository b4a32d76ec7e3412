"""Reference SQL (DuckDB dialect) of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file sits beside the module of its job and reads the
tables under their own names. The SQL is an independent statement of what a
job returns, used to test the Spark plans; it is never run by the jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _load() -> dict[str, str]:
    found = {}
    for folder in ("sources", "operators", "plans"):
        for path in sorted((_ROOT / folder).glob("*.sql")):
            found[path.stem] = path.read_text()
    return found


ORACLE_SQL = _load()
