"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes, from the raw tables registered as views under
their own names, the rows that the query ``NAME`` must return.  The SQL reads
embedded documents with regular expressions and JSON functions, independently of
the library's page reader, so the two can check each other.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` inside it stands for the SQL of ``other``,
    so a query stated as a projection of another does not repeat it."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)
