"""Operators on copies and repeated passages against brute force over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlab.llm import exact_copies, near_copies, repeated_bytes, repeated_words, rolling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, row long"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, copies, periodic text, empty and null ones."""
    rng = random.Random(5)
    words = ["the", "of", "And", "é", "stone", "river", "x", "cloud,", "run."]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(12)]
    texts = [None, "", " ", "one", "One  one", "x " * 300, "x " * 299, "ab " * 77, "word " * 20]
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.6 else " ".join(rng.choices(words, k=15)) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += texts[20:40]
    for text in texts[40:60]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    # Columns named like those that the operators use inside.
    return [(i * 3, t, "k", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_words(documents, rows):
    seen = set()
    expected = {}
    for name, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[name] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_words.drop_repeated_words(documents).collect()}
    assert found == expected


@pytest.mark.parametrize("in_memory", [5_000, 2])
def test_repeated_bytes(documents, rows, monkeypatch, in_memory):
    monkeypatch.setattr(repeated_bytes, "SORTED_ENTRIES", in_memory)
    raw = {name: (text or "").encode() for name, text, *_ in rows}
    times = Counter(b[i : i + 60] for b in raw.values() for i in range(len(b) - 59))
    found = {r.doc_id: r for r in repeated_bytes.drop_repeated_bytes(documents, length=60).collect()}
    for name, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 59):
            if times[text[i : i + 60]] > 1:
                gone[i : i + 60] = b"\1" * 60
        row = found[name]
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone))
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))


def test_long_words_of_two_letters_are_told_apart():
    # Made-up words: in each half of one stands the opposite of the other, at every scale.
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    text = np.frombuffer(f"{one} {other} {one}".encode(), np.uint8)
    first, second, third = rolling.word_hashes(text, *rolling.word_bounds(text))
    assert first == third != second


def test_exact_copies(documents, rows):
    groups = defaultdict(list)
    for name, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(name)
    expected = {n: (min(g), len(g), n == min(g)) for g in groups.values() for n in g}
    found = exact_copies.find_copies(documents).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    left = exact_copies.drop_copies(documents)
    assert left.columns == documents.columns and left.count() == len(groups)


def test_texts_that_share_a_digest_are_told_apart(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (3, "a"), (None, "c")], "doc_id long, text string")
    found = exact_copies.find_copies(documents, digest=lambda text: F.lit("same")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == [
        (0, 0, 1), (1, 1, 3), (2, 2, 1), (3, 1, 3), (3, 1, 3)
    ]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies(documents, rows, size, percent):
    sets = {}
    for name, text, *_ in rows:
        words = WORD.findall((text or "").replace("A", "a").replace("O", "o"))
        k = min(size, len(words))
        sets[name] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {name: name for name in sets}
    for _ in range(8):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_copies.find_near_copies(documents, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {n: (len(s), root[n]) for n, s in sets.items()}


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for operator in (
        repeated_words.drop_repeated_words, repeated_bytes.drop_repeated_bytes,
        exact_copies.find_copies, near_copies.find_near_copies,
    ):
        assert operator(nothing).count() == 0
