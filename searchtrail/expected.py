"""Reference SQL, in DuckDB's dialect, that defines the expected query results.

Each package keeps its statements in its `sql` directory. They are short, single-node implementations
that the tests compare the Spark jobs against. `${name}` includes another statement, and
`${name:column}` includes an expression with that column substituted for `$1`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+):?([\w.]*)\}",
        lambda match: load_expected_sql(match[1]).replace("$1", match[2]),
        template,
    )
