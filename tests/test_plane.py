"""Points in their widest plane against NumPy's singular value decomposition."""

from __future__ import annotations

import numpy as np

from vectorlab.operators.plane import place_points, widest_planes
from vectorlab.plans.plane import points_plane_job
from vectorlab.session import new_work_dir
from vectorlab.sources.lines import read_center_file


def plane_by_svd(points):
    """Coordinates along the first two right singular vectors, largest entry positive."""
    apart = points - points.mean(axis=0)
    found = np.zeros((len(points), 2))
    for i, v in enumerate(np.linalg.svd(apart, full_matrices=False)[2][:2]):
        found[:, i] = apart @ (v if v[np.abs(v).argmax()] > 0 else -v)
    return found


def test_planes_equal_singular_vectors(spark):
    rng = np.random.default_rng(6)
    groups = {
        "wide": rng.normal(size=(400, 6)) * [1, 9, 2, 5, 1, 3] @ rng.normal(size=(6, 6)) + 1e4,
        "line": rng.normal(size=(50, 1)),
        "flat": np.outer(rng.normal(size=60), [3.0, -4.0, 0.0]),
        "one": np.array([[2.0, 3.0]]),
    }
    rows = [(i, name, p.tolist()) for name, points in groups.items() for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "row int, name string, features array<double>").repartition(5)
    centers = {name: points[:3] for name, points in groups.items()}
    placed = place_points(df, centers, widest_planes(df, "name"), "name")
    assert placed.columns == ["row", "name", "cluster_id", "x", "y"]
    got = {(r["name"], r["row"]): r for r in placed.collect()}
    assert len(got) == len(rows)
    for name, points in groups.items():
        expected = plane_by_svd(points)
        near = ((points[:, None] - centers[name][None]) ** 2).sum(axis=2).argmin(axis=1)
        for i in range(len(points)):
            r = got[name, i]
            assert r["cluster_id"] == near[i]
            assert np.allclose([r["x"], r["y"]], expected[i], atol=1e-6 * max(1, np.abs(expected).max()))


def test_centers_are_written_in_the_plane_of_their_points(spark, sf0001):
    root = new_work_dir(spark, "test-planes")
    rows = points_plane_job(spark, sf0001, root).collect()
    datasets = {r.dataset for r in rows}
    assert len(datasets) > 15
    assert len({(r.file_path, r.line_no) for r in rows}) == len(rows)
    for name in sorted(datasets)[:3]:
        mine = [r for r in rows if r.dataset == name]
        x, y = np.array([[r.x, r.y] for r in mine]).T
        assert abs(x.mean()) <= 1e-6 * np.abs(x).max() and x.var() >= y.var()
        assert abs(np.mean(x * y)) <= 1e-6 * x.var()
        centers = read_center_file(spark, f"{root}/{name}.txt").collect()
        assert {r.cluster_id for r in mine} <= {c.cluster_id for c in centers}
        assert all(len(c.center) == 2 for c in centers)
