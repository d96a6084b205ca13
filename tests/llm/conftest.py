import pytest

from llm.corpus import SCHEMA, prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, very long and repeated texts, and rows without ID."""
    a, b = prose(1, 60), prose(2, 60)
    rows = [
        (0, None, None, None, None, None, None, None, None),
        (1, "", "en", "s", 0, 1, "x", "y", 2),
        (2, " \t\n", "en", "s", 3, 1, "x", "y", 2),
        (3, a, "en", "s", len(a), 1, "x", "y", 2),
        (3, a, "en", "s", len(a), 1, "x", "y", 2),
        (4, a + " end", "en", None, None, 1, "x", "y", 2),
        (None, b, "en", "s", len(b), 1, "x", "y", 2),
        (5, prose(3, 30_000), "fr", "s", None, 1, "x", "y", 2),
        (6, "one two", None, "s", 7, 1, "x", "y", 2),
        (7, "ONE\vtwo", "en", "s", 7, 1, "x", "y", 2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
