"""Sums over all ways to split a word, against listing every way (pieces and words made up for the test)."""

import numpy as np

from shelfscope.llm.language_id import Splits
from shelfscope.llm.pieces import SPACE

PIECES = [SPACE, SPACE + "a", SPACE + "ab", "a", "b", "ab", "ba", "aba", "bab"]
UNKNOWN = 1e-7  # a character without a piece


def every_way(text):
    """All ways to cut a text into pieces, a character without one standing alone."""
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in PIECES or size == 1:
            yield from ([text[:size], *rest] for rest in every_way(text[size:]))


def test_scores_and_expected_uses_sum_over_all_splits():
    probabilities = np.random.default_rng(3).dirichlet(np.ones(len(PIECES)), size=2).T
    splits = Splits(PIECES, probabilities)
    words = ["ababa", "aaaaa", "bcabb", "babab"]
    weights = np.array([[1.0, 2.0], [3.0, 0.0], [1.0, 1.0], [0.5, 4.0]])
    total, used = np.zeros((len(words), 2)), np.zeros_like(probabilities)
    for i, word in enumerate(words):
        ways = [*every_way(SPACE + word)]
        chances = np.array([np.prod([probabilities[PIECES.index(p)] if p in PIECES else [UNKNOWN] * 2 for p in way], axis=0)
                            for way in ways])
        total[i] = chances.sum(axis=0)
        for way, chance in zip(ways, chances):
            for piece in way:
                if piece in PIECES:
                    used[PIECES.index(piece)] += weights[i] * chance / total[i]
    assert np.allclose(splits.scores(words), np.log(total), rtol=1e-12)
    assert np.allclose(splits.expected(words, weights), used, rtol=1e-9)
