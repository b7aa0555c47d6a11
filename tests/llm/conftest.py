import random

import pytest

#: Columns that operators might use for their own work, beside those of a documents table.
CLASHING = ("id", "digest", "score", "keep", "copy", "shard", "_slot", "_words", "_statistics", "target", "size")


@pytest.fixture(scope="session")
def prose():
    """Made-up text of a number of different words."""

    def make(seed: int, n: int = 120) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (doc_id, text, source), with clashing extra columns."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)

    def make(rows):
        full = [(i, text, "en", source, len(text or ""), *CLASHING) for i, text, source in rows]
        return spark.createDataFrame(full, schema)

    return make


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Rows with NULLs, empty texts, repeated rows and ids, a long text and characters beyond ASCII."""
    long = prose(1, 60_000)
    return [
        (1, None, "web"), (2, "", "web"), (3, "   \n\t ", None), (None, prose(2), "web"), (4, prose(3), None),
        (4, prose(3), None), (5, prose(4), "web"), (5, prose(5), "books"), (6, long, "books"), (7, "naïve café 東京 😀  x", "web"), (8, "one", "web"),
    ]
