"""Reference SQL of the jobs, used by the tests to check the Spark plans.

Each ``sql/<name>.sql`` file states what a query returns in plain SQL over the
raw tables (DuckDB dialect).  ``{{fragment}}`` pulls in a shared common table
expression from ``sql/fragments/<fragment>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """The reference SQL of ``name`` with its fragments expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: (_DIR / "fragments" / f"{m.group(1)}.sql").read_text().strip(), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
