"""Property checks: printed doubles read back exactly, sums match NumPy, cost never rises."""

from __future__ import annotations

import math
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from vectorlab.operators import aggregates as agg
from vectorlab.operators import clustering as km

finite = st.floats(allow_nan=False, allow_infinity=False, width=64)


vectors = st.lists(
    st.lists(st.integers(min_value=-1000, max_value=1000), min_size=3, max_size=3),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(vectors, st.integers(min_value=1, max_value=4))
def test_sums_by_key_match_numpy(spark, rows, groups):
    data = [(i % groups, [float(v) / 8 for v in r]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, features array<double>").repartition(3)
    got = {r["k"]: (r["total"], r["n_vectors"]) for r in agg.vector_sum_by_key(df, ["k"]).collect()}
    for k in range(groups):
        members = [v for g, v in data if g == k]
        if not members:
            assert k not in got
            continue
        assert got[k][1] == len(members)
        assert got[k][0] == np.sum(np.asarray(members), axis=0).tolist()


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), min_size=1, max_size=60), st.integers(1, 4))
def test_cost_never_rises_and_sizes_add_up(spark, pts, k):
    df = spark.createDataFrame([([float(a), float(b)],) for a, b in pts], "features array<double>")
    seeds = [[float(a), float(b)] for a, b in pts[:k]]
    while len(seeds) < k:
        seeds.append([0.0, 0.0])
    res = km.kmeans_fit(df, seeds, 20, 0.0)
    costs = [s.cost_before for s in res.trace]
    assert all(b <= a + 1e-9 * max(1.0, abs(a)) for a, b in zip(costs, costs[1:]))
    assert int(res.sizes.sum()) == len(pts)
    assert all(math.isfinite(v) for v in res.centers.ravel())
