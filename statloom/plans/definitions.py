"""Reference SQL definitions of job results, in DuckDB's dialect, over views named after the input tables.

The queries favour clarity over scalability, and the tests validate job output against them.
Each study stores them in its `sql` directory, where `{{name}}` expands to the query in `name.sql`.
"""

from __future__ import annotations

import re
from importlib import resources


def load_definition(study: str, name: str) -> str:
    template = (resources.files(__package__) / study / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_definition(study, match[1])})",
        template,
    )
