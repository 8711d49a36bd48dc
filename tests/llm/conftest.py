"""Made-up documents for the text operators; all texts here are invented for the tests."""

from __future__ import annotations

import random

import pytest


def prose(rng: random.Random, words: int) -> list[str]:
    syllables = ["ba", "ré", "to", "lin", "Mo", "ka", "ßu", "wen", "di", "or"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words)]


@pytest.fixture(scope="session")
def documents():
    """(doc_id, text, source) rows: prose, copies with edits, shared passages, odd and empty texts."""
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 12, 40, 90, 300])) for _ in range(60)]
    rows = [" ".join(w) for w in base]
    for _ in range(120):  # copies with up to a third of their words changed
        words = list(base[rng.randrange(8)] if rng.random() < 0.7 else rng.choice(base))
        for _ in range(rng.randrange(1 + len(words) // 3)):
            words[rng.randrange(len(words))] = "".join(rng.choices("abcdefgh", k=5))
        rows.append(" ".join(words))
    rows += [rows[3]] * 70 + ["", None, " \n\t ", "one", "One", "two three", "?! ...", "a b c d", "x " * 5000, "é" * 3000]
    return [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(rows)]


@pytest.fixture(scope="session")
def document_table(spark, documents):
    return spark.createDataFrame(documents, "doc_id long, text string, source string").repartition(5)


@pytest.fixture(scope="session")
def empty_table(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")
