"""Made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "mer", "tos", "vin") for b in ("n", "ra", "st", "eli", "ö", "x1")]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nothing, white space, single words, ties, non-ASCII text and one very long text; made up for the tests."""
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 90))) for _ in range(40)]
    return [
        None, "", " ", "\n\t \x0b", "word", "Word", "two words", "a a a a a a", "a b c", "あい \U0001f600 あい",
        "same line\nsame line\n\nsame line", "x" * 5000, " ".join(rng.choices(WORDS, k=30_000)), *prose, prose[0], prose[0], prose[1].upper(),
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts as a table with NULL sources and columns whose names operators use themselves."""
    rows = [(i, text, f"s{i % 4}" if i % 5 else None, i, "mine") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
