"""Element-wise vector sums, the broadcast of totals, and batch maps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlab.operators import aggregates as agg


def round_rows(spark):
    # Rounds 0..2 and workers 1..4; each vector is three copies of part * round.
    rows = [(r, p, [float(p * r)] * 3) for r in range(3) for p in range(1, 5)]
    return spark.createDataFrame(rows, "round int, part int, features array<double>")


def test_sum_by_round(spark):
    got = {r["round"]: r for r in agg.vector_sum_by_key(round_rows(spark), ["round"]).collect()}
    assert {k: v["total"] for k, v in got.items()} == {0: [0.0] * 3, 1: [10.0] * 3, 2: [20.0] * 3}
    assert all(v["n_vectors"] == 4 for v in got.values())


def test_sum_of_everything_with_and_without_identity_map(spark):
    df = round_rows(spark)
    assert agg.vector_sum(df).first()["total"] == [30.0] * 3
    mapped = agg.map_vector_batches(df, "features", lambda m: m)
    assert agg.vector_sum(mapped).first()["total"] == [30.0] * 3


def test_every_row_gets_its_total(spark):
    rows = agg.with_vector_total(round_rows(spark), []).collect()
    assert len(rows) == 12 and all(r["total"] == [30.0] * 3 for r in rows)
    by_round = agg.with_vector_total(round_rows(spark), ["round"]).collect()
    assert all(r["total"] == [10.0 * r["round"]] * 3 for r in by_round)


def test_rows_of_null_groups_and_without_vectors_keep_their_place(spark):
    df = spark.createDataFrame([(None, [1.0]), (None, [2.0]), (1, None), (2, [5.0])], "k int, features array<double>")
    rows = agg.with_vector_total(df, ["k"]).collect()
    assert sorted((r["k"] or 0, r["total"] or []) for r in rows) == [(0, [3.0]), (0, [3.0]), (1, []), (2, [5.0])]


def test_ragged_fails_by_default_and_truncates_on_request(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([10.0, 20.0],)], "features array<double>")
    with pytest.raises(Exception):
        agg.vector_sum(df).collect()
    assert agg.vector_sum(df, ragged="truncate").first()["total"] == [11.0, 22.0]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k int, features array<double>")
    row = agg.vector_sum(df).first()
    assert row["total"] == [] and row["n_vectors"] == 0
    assert agg.vector_sum_by_key(df, ["k"]).count() == 0


def test_empty_arrays_sum_to_empty(spark):
    df = spark.createDataFrame([([],), ([],)], "features array<double>")
    row = agg.vector_sum(df).first()
    assert row["total"] == [] and row["n_vectors"] == 2


def test_batch_map_does_not_depend_on_batching(spark):
    rng = np.random.default_rng(1)
    rows = [([float(v) for v in rng.normal(size=d)],) for d in (2, 3, 2, 5, 3) * 40] + [(None,)]
    df = spark.createDataFrame(rows, "features array<double>")
    def doubled(m):
        return m * 2.0

    one = agg.map_vector_batches(df.coalesce(1), "features", doubled).collect()
    many = agg.map_vector_batches(df.repartition(7), "features", doubled).collect()
    key = lambda r: (r["features"] is None, r["features"] or [])
    assert sorted(one, key=key) == sorted(many, key=key)
    assert sorted((r["features"] for r in one if r["features"]), key=len)[0] is not None


def test_batch_map_doubles_the_sum(spark):
    df = round_rows(spark)
    mapped = agg.map_vector_batches(df, "features", lambda m: m * 2.0)
    assert agg.vector_sum(mapped).first()["total"] == [60.0] * 3


def test_mean_by_key(spark):
    row = agg.mean_vector_by_key(round_rows(spark).withColumn("g", F.lit(1)), ["g"]).first()
    assert row["n_vectors"] == 12 and row["mean"] == [2.5] * 3
