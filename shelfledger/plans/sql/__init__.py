"""Expected job results, implemented independently as DuckDB SQL over views of the input tables."""

from __future__ import annotations

import re
from pathlib import Path


def load_expected_sql(name: str) -> str:
    """Load the statement in `<name>.sql` and expand its subquery placeholders."""
    return expand_subqueries(
        (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Replace each `{{name}}` placeholder with the contents of `<name>.sql` in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
