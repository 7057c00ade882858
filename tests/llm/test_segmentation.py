"""Scores and fits over all segmentations, against plain counts of every segmentation."""

from __future__ import annotations

import math

import numpy as np

from vectorlab.llm import language

PIECES = sorted([*(bytes([b]) for b in range(256)), b" a", b"ab", b"abc", b"bca", b"abcabcabcabcab", b" abcab", b"xyz"])
NUMBERS = {piece: i for i, piece in enumerate(PIECES)}


def segmentations(word: bytes) -> list[list[int]]:
    """Every way to cut a short word into pieces."""
    if not word:
        return [[]]
    heads = [n for n in range(1, len(word) + 1) if word[:n] in NUMBERS]
    return [[NUMBERS[word[:n]], *rest] for n in heads for rest in segmentations(word[n:])]


def log_probability(word: bytes, chance: np.ndarray) -> float:
    """The summed probability of all segmentations of a word of any length, in logarithms."""
    known = [0.0]
    for end in range(1, len(word) + 1):
        begins = [b for b in range(max(0, end - 14), end) if word[b:end] in NUMBERS]
        ways = [known[b] + math.log(chance[NUMBERS[word[b:end]]]) for b in begins]
        known.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
    return known[-1]


def test_words_of_any_length_are_scored_whole():
    rng = np.random.default_rng(1)
    chance = rng.random((len(PIECES), 2)) ** 8 + 1e-9
    chance /= chance.sum(axis=0)
    mixed = bytes(rng.choice(list(b"abcxyz"), 3000))
    words = [b"a", b"abc" * 700, b"xyz", b"q" * 2000, b"zzabczz", "é中".encode() * 50, mixed, b"abcab"]
    text = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]
    found = language.word_scores(text, starts, language.piece_tables(PIECES), chance)
    expected = [[log_probability(b" " + w, chance[:, k]) for k in (0, 1)] for w in words]
    np.testing.assert_allclose(found, expected, rtol=1e-10)
    assert math.isclose(found[-1, 0], math.log(sum(math.prod(chance[s, 0]) for s in segmentations(b" abcab"))))


def test_fitted_pieces_equal_expected_counts():
    words, counts = [b"abcabca", b"a", b"xyzab", b"bcabcabcabcabcabca"], np.array([3, 1, 2, 5])
    chance = np.full(len(PIECES), 1 / len(PIECES))
    for _ in range(language.ITERATIONS):
        expected = np.full(len(PIECES), 0.05)
        for word, n in zip(words, counts):
            ways = segmentations(b" " + word)
            likely = np.array([math.prod(chance[w]) for w in ways])
            for way, share in zip(ways, likely / likely.sum()):
                np.add.at(expected, way, n * share)
        chance = expected / expected.sum()
    np.testing.assert_allclose(language.fit_pieces(words, counts, PIECES), chance, rtol=1e-9)


def test_pieces_of_every_length_are_in_the_tables():
    tables = language.piece_tables(PIECES)
    assert sorted(n for _, numbers in tables for n in numbers if n >= 0) == list(range(len(PIECES)))
