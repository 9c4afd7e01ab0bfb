"""Odd rows that every operator on documents must take."""

import pytest

#: Rows with nulls, empty and white-space texts, repeated rows and ties, and
#: columns named like those that the operators add; made up for the tests.
ODD_DOCS = [
    (1, "one two three four", "en", "a", 18, "x", 7),
    (1, "one two three four", "en", "a", 18, "x", 7),
    (2, None, None, None, None, None, None),
    (3, "", "en", "a", 0, "x", 7),
    (4, " \t\n", "en", "", 3, "x", 7),
    (5, "one two three four", "de", None, 18, "x", 7),
    (6, "word " * 3000, "en", "b", 15000, "x", 7),
    (7, "Ünï côdé   text 1,5 km", None, "b", None, "x", None),
]
ODD_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard int"


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ODD_DOCS, ODD_COLUMNS)
