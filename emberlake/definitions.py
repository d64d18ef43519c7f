"""Reference SQL definitions of the query results.

Each package stores its definitions in a ``sql`` folder next to its code. They target DuckDB and
favour clarity over scalability, and the tests validate the Spark jobs against them. A definition
can reference another as a subquery with a ``${name}`` placeholder.
"""

import re
from pathlib import Path


def expand_definitions(sql: str) -> str:
    """Recursively inline each ``${name}`` so that the SQL references only the input tables."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{get_definition(match[1])})", sql)


def get_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"There is no SQL definition named {name!r}")
    return expand_definitions(path.read_text(encoding="utf-8"))
