"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` computes one result over views named after the input
tables. ``__OTHER_NAME__`` placeholders inline another file as a subquery, and
the shared macros in ``_macros.sql`` are prepended, so every script runs on its
own. The test suite compares the Spark plans with these scripts.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"__([A-Z_]+)__")


def _body(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()
    return _PLACEHOLDER.sub(lambda m: _body(m.group(1).lower()), text)


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def macros() -> str:
    """Macro definitions the scripts share (JSON leaves, UTC+8 date and hour)."""
    return (HERE / "_macros.sql").read_text()


def reference_sql(name: str) -> str:
    """The self-contained script for ``name``: macro definitions, then the query."""
    return macros() + "\n" + _body(name)
