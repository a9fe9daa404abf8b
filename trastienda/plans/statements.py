"""Load the DuckDB `.sql` equivalents of the queries, written for clarity over performance."""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent.parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the named SQL file, recursively expanding each `{{other}}` include into a subquery."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
