"""Reference SQL that defines each query's expected result, written for DuckDB and independent of the Spark code.

The statements live in a ``sql`` directory next to the queries and read the archive tables as views.
The tests compare each query's output with that of its reference statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def expand(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))
