"""Load the reference SQL files stored alongside the jobs.

Each file defines one job's expected output in plain DuckDB SQL, with no regard for scale. The tests
validate the Spark jobs against them. A `${name}` placeholder includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists. Approximate and model-based jobs have no such file."""
    return name in _FILES


def load_sql(name: str) -> str:
    """Return the statement in `<name>.sql`, with includes expanded recursively."""
    sql = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
