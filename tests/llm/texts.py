"""Small text tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " ", "\n\t ", "one", "one two", "Ünï çode — “quotes” 漢字 x　y", "a\x00b \x1c c  \x85 d", "!" * 50, "x" * 3000]


def some_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n)]


def documents(spark, texts: list, first_id: int = 0):
    """A documents table; its ids count up, and one more row has neither id nor other values."""
    rows = [(first_id + i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
