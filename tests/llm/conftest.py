"""Small corpus tables for the operator tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build


#: Rows that a corpus should not hold but does.
ODD_ROWS = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "word", "b"), (4, "word", "b"), (5, "w ord", "b"),
    (6, "Überß ñandú 😀 " * 50, "c"), (7, "x" * 200_000, "c"), (8, "a b c d e f g " * 8000, "a"), (None, "no id", None),
]
