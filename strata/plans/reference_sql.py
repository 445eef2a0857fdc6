"""Reference SQL (DuckDB dialect) stating what some jobs return, for checking them.

Each ``sql/{name}.sql`` file computes the result of the job of the same
name over the landed tables registered as views under their table names.
``{other}`` inside a file stands for the SQL of ``sql/other.sql`` as a
subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")

# Shared pieces used by other files, not jobs of their own.
FRAGMENTS = ("landed_files", "model_files", "csv_checked", "order_header_stand_in", "landed_keys")


def names() -> list[str]:
    """Jobs with reference SQL (helper fragments excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)


def load(name: str) -> str:
    """The reference SQL of ``name`` with its ``{fragment}`` references expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        ref = match.group(1)
        return load(ref) if (SQL_DIR / f"{ref}.sql").exists() else match.group(0)

    return _PLACEHOLDER.sub(expand, text)
