"""Fixtures for small edge-case corpora. All texts in these tests are synthetic."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows.

    Extra columns are added to check for name collisions with the operators' internal columns.
    """

    def build_documents(rows):
        df = frame(rows, "doc_id long, text string").coalesce(2)
        return df.selectExpr(
            "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        )

    return build_documents


@pytest.fixture(scope="session")
def awkward_rows():
    """Return the edge-case rows, followed by a duplicate row and a row with a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[4], (None, "a text without an id")]
