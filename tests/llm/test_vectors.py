"""Vector codes against the same fit in plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vectorlab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, whole string"


def plain_fit(rows):
    """Codes, errors and codebooks by the definition, one number at a time."""
    kept = [(i, [math.floor(4096 * x) for x in v], g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    size = len(kept[0][1]) // 8
    cut = [[v[p * size : p * size + size] for p in range(8)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(near(v[p], book), []).append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*groups[e])] if e in groups else book[e] for e in range(len(book))]
    codes = [[near(v[p], books[p]) for p in range(8)] for v in cut]
    errors = [sum(apart(v[p], books[p][c[p]]) for p in range(8)) for v, c in zip(cut, codes)]
    totals = {}
    for (_, _, label), error in zip(kept, errors):
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted(
        (str(i), "".join(f"{x:02x}" for x in c), e, totals[g], digest) for (i, _, g), c, e in zip(kept, codes, errors)
    )


@pytest.mark.parametrize("n, spread", [(300, 1.0), (40, 16_000.0), (5, 0.01)])
def test_codes_equal_plain_integers(spark, n, spread):
    rng = random.Random(n)
    f32 = lambda x: float(np.float32(x))
    rows = [(i, [f32(rng.choice([-1, 0, 1]) * spread * rng.choice([1, rng.random()])) for _ in range(16)], rng.choice([1, 2, None])) for i in range(3, n)]
    rows += [rows[0], rows[1], (None, rows[0][1], 1), (0, None, 1), (1, [None] * 16, 1), (2, [f32("nan"), *[0.0] * 15], 1), (2, [f32("-inf")] * 16, 1)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    found = vector_codes.compress_vectors(table).collect()
    assert sorted((str(r.vec_id), *list(r)[1:]) for r in found) == plain_fit(rows)


def test_no_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, 1, "")], SCHEMA)).collect() == []


def test_products_are_exact():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-vector_codes.LARGEST, vector_codes.LARGEST, (n, 9)) for n in (50, 20))
    assert (vector_codes.exact_products(a, b) == (a.astype(object) @ b.astype(object).T)).all()


def test_codes_decode_to_their_entries(spark):
    books = np.arange(8 * 3 * 2).reshape(8, 3, 2) * 4096
    table = spark.createDataFrame([("0001020001020001",), (None,)], "code string")
    found = [r.v for r in table.select(vector_codes.decode_vectors("code", books).alias("v")).collect()]
    assert found == [[float(x) for p, e in enumerate([0, 1, 2, 0, 1, 2, 0, 1]) for x in (6 * p + 2 * e, 6 * p + 2 * e + 1)], None]
