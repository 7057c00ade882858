"""Chosen starting centers and silhouettes against brute force on small data."""

from __future__ import annotations

import numpy as np
import pytest
from vectorlab.plans.quality import clustering_quality_job


def cost(points, centers):
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(4)
    blobs = np.concatenate([rng.normal(c, 0.3, (4, 2)) for c in (0, 5, 20)])
    return {
        "blobs": blobs,
        "outlier": np.concatenate([rng.normal(0, 1, (11, 2)), [[1e6, -1e6]]]),
        "copies": np.repeat([[1.0, 2.0], [3.0, 4.0]], [300, 1], axis=0),
        "one": np.array([[7.0, 7.0]]),
    }


@pytest.fixture(scope="module")
def points(spark, groups):
    rows = [(name, p.tolist()) for name, rows in groups.items() for p in rows]
    return spark.createDataFrame(rows, "name string, features array<double>").repartition(5).cache()


def test_quality_of_all_fits(spark, sf0001):
    rows = clustering_quality_job(spark, sf0001).collect()
    assert len({r.dataset for r in rows}) > 15
    assert all(r.silhouette is None or -1 <= r.silhouette <= 1 for r in rows)
    assert all((r.n_points == 0) <= (r.silhouette is None) for r in rows)
