"""Small made-up corpora."""

import random

import pytest

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture()
def prose():
    """A function that invents texts: sentences of made-up words, other ones for each seed."""
    def write(seed: int, sentences: int = 12) -> str:
        rng = random.Random(seed)
        word = lambda: "".join(rng.choices(LETTERS, k=rng.randint(2, 9)))
        return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(sentences))
    return write


@pytest.fixture()
def documents(spark):
    """A function that makes a documents table of (doc_id, text) with columns that operators also use inside."""
    def table(rows):
        return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, key string, n int")
    return table
