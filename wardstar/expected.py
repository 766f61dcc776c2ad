"""Reference queries in plain DuckDB SQL that define each job's expected output.

The queries live in the `sql` directory next to each job's code, and the tests compare job output against
them. They favor obvious correctness over performance. `{{name}}` inlines another query as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _statement_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("**/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _statement_files()


def expected_sql(name: str) -> str:
    """Return the named query over the input tables, with all placeholders recursively expanded."""
    template = _statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
