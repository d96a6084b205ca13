"""Made-up documents for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, kept string, row long"


def prose(seed, n, letters="abcdeé"):
    """Made-up words for the tests."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


def documents(spark, texts, source="s"):
    """Documents numbered from 0, with more columns than any operator needs."""
    rows = [(i, t, "en", source, t and len(t), 1, "x", "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
