"""Plain-SQL statements of the non-geometric jobs, used to cross-check them.

Each ``sql/<job>.sql`` computes what the job of the same name returns, over
the landed tables registered as views under their own names (DuckDB
dialect).  ``{{name}}`` inside a statement inlines another statement.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def statement(name: str) -> str:
    """The SQL text of one job with its inlined parts expanded."""
    text = _raw(name)
    return re.sub(r"\{\{(\w+)\}\}", lambda m: statement(m.group(1)), text)


def all_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {n: statement(n) for n in names}
