"""Fixtures for the corpus operators; all texts in these tests are made up for them."""

from __future__ import annotations

import os
import random

import pytest



@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def prose():
    """A function that makes texts of so many words from a small invented vocabulary."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=rng.randint(2, 9))) for _ in range(900)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
