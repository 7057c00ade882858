"""Packed documents: every token in its place, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vectorlab.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def best_fit(sizes, limit):
    """Number of sequences when each piece, longest first, goes where it leaves the least room."""
    room = []
    for n in sorted(sizes, reverse=True):
        fitting = [r for r in room if r >= n]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else limit) - n)
    return len(room)


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(3)
    for _ in range(300):
        limit = rng.randint(1, 40)
        sizes = [rng.randint(1, limit) for _ in range(rng.randint(0, 60))]
        counts = np.bincount(sizes, minlength=limit + 1).astype(np.int64)
        plan = packing.plan_sequences(counts)
        used = [n for chosen, times in plan for n in chosen * times]
        assert sorted(used) == sorted(sizes)
        assert all(sum(chosen) <= limit for chosen, _ in plan)
        assert sum(times for _, times in plan) <= best_fit(sizes, limit) + 1


def test_plan_does_not_grow_with_the_number_of_pieces():
    counts = np.random.default_rng(1).integers(0, 50, 2049)
    counts[0], counts[500] = 0, 10**12  # one length of a trillion copies
    plan = packing.plan_sequences(counts)
    assert len(plan) < 3 * 2048
    total = sum(times for _, times in plan)
    assert total - counts @ np.arange(2049) / 2048 < 0.03 * total


def test_packed_sequences_hold_all_tokens(spark, definition):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "words", "größe", "x,y.", "\n"], k=rng.randint(1, 90))) for _ in range(300)]
    rows = [*enumerate(["", None, "same text"] + ["same text"] * 200 + texts + ["long text " * 3000]), (5, "twice"), (None, "no id")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, offset int, ids string").repartition(7)
    packed = packing.assign_sequences(packing.cut_documents(documents, definition, 64), 64).collect()

    library = Tokenizer.from_str(definition)
    expected = sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows)
    whole = {}
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        whole.setdefault(str(r.doc_id), []).append((r.piece, r.start, ids))
    assert {k for k, _ in expected} == set(whole)
    for name, ids in expected:
        if name != "5":  # two documents share this id
            pieces = sorted(whole[name])
            assert [i for _, _, part in pieces for i in part] == ids
            assert [(p, s) for p, s, _ in pieces] == [(i, max(0, len(ids) - 64 * (len(pieces) - i))) for i in range(len(pieces))]
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [o for o, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= best_fit([r.length for r in packed], 64) + 1

    joined = packing.join_sequences(spark.createDataFrame(packed)).collect()
    assert sorted(len(r.ids) // 4 for r in joined) == sorted(r.n_tokens for r in joined)
    assert sum(r.n_tokens for r in joined) == sum(len(ids) for _, ids in expected)


def test_nothing_to_pack(spark, definition):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.assign_sequences(packing.cut_documents(none, definition)).collect() == []
