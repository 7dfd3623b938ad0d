"""Rows that the tests of the training-data operators build on."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def own_key(monkeypatch):
    """A key made up for the tests."""
    monkeypatch.setenv("PSEUDONYM_KEY", "made up for the tests")


@pytest.fixture(scope="session")
def words():
    """A text of made-up words: words(seed, n)."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abdeginorst", k=rng.randint(2, 8))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def docs(spark):
    """A table of documents from texts, or from (doc_id, text) pairs."""

    def make(rows: list) -> object:
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts(words):
    """Texts made up to be awkward: none, empty, white space, other scripts, runs of spaces, very long, repeated."""
    return [None, "", " ", "\n\n", "a", "a", "Ünïcode  漢字 🙂\tx", "  two  spaces ", "x" * 5000, words(1, 9000), words(2, 40), words(2, 40)]
