"""Reference DuckDB SQL that the tests use to verify the corpus queries.

``NAME.sql`` computes the expected result of the query ``NAME`` by brute force, over views named
after the tables.
"""

from importlib import resources


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements, keyed by query name."""
    files = [
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
