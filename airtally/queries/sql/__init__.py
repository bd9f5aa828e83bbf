"""Reference implementations of the queries in plain DuckDB SQL, using the dates of the worked example.

The statements favour clarity over performance, and the tests compare the Spark results against them. They expect each
input table as a view of the same name. `${name}` expands to the statement in `name.sql`, in this package or in `parts`.
"""

import re
from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL for `name`, with placeholders expanded recursively."""
    sql_dir = files(__name__)
    file = sql_dir / f"{name}.sql"
    template = (
        file if file.is_file() else sql_dir / "parts" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_statement(match[1])})", template
    )


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
