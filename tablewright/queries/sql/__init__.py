"""Reference DuckDB SQL that the tests compare query results against.

``NAME.sql`` defines the expected result of query ``NAME``, using views named after the tables.
A ``{{PART}}`` placeholder expands to the common table expressions in ``shared/PART.sql``.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    files = [entry.name for entry in resources.files(__name__).iterdir()]
    return sorted(file.removesuffix(".sql") for file in files if file.endswith(".sql"))


def get_query_sql(name: str) -> str:
    """Return the SQL for a query with all placeholders expanded."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_query_sql(f"shared/{match[1]}"), template
    ).strip()
