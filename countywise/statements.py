"""Reference SQL statements for validating job output with DuckDB.

Each statement is a file in the ``sql`` folder of its job's package and reads the input tables by
name. A ``{{name}}`` placeholder includes another statement as a subquery.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its includes."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"there is no statement called {name}")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
