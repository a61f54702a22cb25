"""Reference implementations of the reports and jobs in DuckDB SQL.

Each package keeps its queries in a `sql` directory, one file per result. They are written for
readability rather than scale, and the Spark implementations are tested against them. A query reads
each dataset as a table of the same name, and can include another file with `{{name}}`.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql` and expand its includes."""
    return expand_includes(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with that file's SQL as a parenthesized subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
