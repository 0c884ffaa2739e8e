"""Rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve wi xo zu".split()


@pytest.fixture(scope="session")
def prose():
    """A function that makes up sentences of invented words: prose(seed, words)."""

    def make(seed: int, count: int) -> str:
        rng = random.Random(seed)
        tokens = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]
        lines = [" ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)]
        return " ".join(lines)

    return make
