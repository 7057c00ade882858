"""K-means rules on small hand-made point sets, and against MLlib on a real dataset."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vectorlab.operators import clustering as km
from vectorlab.operators.kernels import in_few_tasks
from vectorlab.operators.nearest import CenterIndex, nearest
from vectorlab.plans import clustering as plans
from vectorlab.plans.common import dataset_inputs, run_config


def points(spark, rows):
    return spark.createDataFrame([([float(v) for v in r],) for r in rows], "features array<double>")


def test_two_blobs_converge(spark):
    df = points(spark, [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)])
    res = km.kmeans_fit(df, [[0, 0], [12, 12]], 10, 1e-4)
    assert res.centers.tolist() == [[1.0, 1.0], [11.0, 11.0]]
    assert res.sizes.tolist() == [4, 4]
    assert res.iterations == 2 and res.converged
    assert [s.cost_before for s in res.trace] == [32.0, 16.0]


@pytest.mark.parametrize(
    "max_iter,epsilon,expected,iterations,converged",
    [
        (0, 0.0, [[0, 0], [2, 0]], 0, False),
        (1, 0.0, [[0, 0], [6, 0]], 1, False),
        (2, 0.0, [[1, 0], [8, 0]], 2, False),
        (3, 0.0, [[2, 0], [12, 0]], 3, False),
        (10, 0.0, [[2, 0], [12, 0]], 4, True),
        (10, 4.0, [[0, 0], [6, 0]], 1, True),
        (10, 3.9, [[1, 0], [8, 0]], 2, True),
    ],
)
def test_stopping_rules(spark, max_iter, epsilon, expected, iterations, converged):
    df = points(spark, [(0, 0), (2, 0), (4, 0), (12, 0)])
    res = km.kmeans_fit(df, [[0, 0], [2, 0]], max_iter, epsilon)
    assert res.centers.tolist() == [[float(a), float(b)] for a, b in expected]
    assert res.iterations == iterations
    assert res.converged == converged
    assert int(res.sizes.sum()) == 4


@pytest.mark.parametrize(
    "rows,seeds,max_iter,expected",
    [
        ([(1, 0)], [(0, 0), (2, 0)], 1, [(1, 0), (2, 0)]),
        ([(0, 0), (2, 0)], [(0, 0), (100, 100)], 10, [(1, 0), (100, 100)]),
        ([(0, 0), (4, 0)], [(0, 0), (0, 0)], 1, [(2, 0), (0, 0)]),
        ([(0, 0), (4, 0)], [(0, 0), (0, 0)], 10, [(4, 0), (0, 0)]),
        ([], [(0, 0), (2, 0)], 10, [(0, 0), (2, 0)]),
    ],
    ids=["tie-lowest-id", "empty-cluster", "duplicate-one-step", "duplicate-converged", "no-points"],
)
def test_edge_cases(spark, rows, seeds, max_iter, expected):
    res = km.kmeans_fit(points(spark, rows), seeds, max_iter, 0.0)
    assert res.centers.tolist() == [[float(a), float(b)] for a, b in expected]


def test_wrong_dimension_fails(spark):
    with pytest.raises(Exception):
        km.kmeans_fit(points(spark, [(1, 2, 3)]), [[0, 0], [2, 0]], 5, 0.0)


@pytest.mark.parametrize("kwargs", [{"k": 3}, {"epsilon": -1.0}, {"max_iter": -1}])
def test_invalid_arguments(spark, kwargs):
    args = {"max_iter": 10, "epsilon": 0.0, "k": None}
    args.update(kwargs)
    with pytest.raises(ValueError):
        km.kmeans_fit(points(spark, [(0, 0)]), [[0, 0], [2, 0]], **args)


def test_assignment_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 5)).round(2)
    data[:20] = data[20:40]  # repeated points count separately
    seeds = data[:7].copy()
    seeds[6] = seeds[5]  # duplicate seeds: ties go to the lower id
    df = points(spark, data.tolist())
    got = km.assign_clusters(df, seeds).select("features", "cluster_id", "sq_dist").collect()
    for row in got:
        x = np.asarray(row["features"])
        d = [float(np.cumsum((x - c) ** 2)[-1]) for c in seeds]
        assert row["cluster_id"] == int(np.argmin(d))
        assert row["sq_dist"] == min(d)
        assert row["cluster_id"] != 6


def test_kernel_statistics_match_native_assignment(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(500, 3))
    seeds = data[:4]
    df = points(spark, data.tolist()).repartition(5)
    stats = km.cluster_statistics(df, {"": seeds})[""]
    native = km.assign_clusters(df, seeds).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("s")
    ).collect()
    for r in native:
        assert stats.counts[r["cluster_id"]] == r["n"]
        assert stats.sse[r["cluster_id"]] == pytest.approx(r["s"], rel=1e-12)


def test_cost_never_rises_and_sizes_add_up(spark, sf001):
    inputs = dataset_inputs(spark, sf001)
    cfg = run_config(spark, sf001, inputs.dataset)
    res = km.kmeans_fit(inputs.points, inputs.seeds, cfg.max_iter, cfg.epsilon)
    costs = [s.cost_before for s in res.trace]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))
    assert int(res.sizes.sum()) == inputs.points.count()


def test_matches_mllib_from_the_same_seeds(spark, sf001):
    from pyspark.mllib.clustering import KMeans, KMeansModel

    inputs = dataset_inputs(spark, sf001)
    cfg = run_config(spark, sf001, inputs.dataset)
    ours = km.kmeans_fit(inputs.points, inputs.seeds, cfg.max_iter, cfg.epsilon)
    rdd = inputs.points.select("features").rdd.map(lambda r: list(r[0])).cache()
    model = KMeans.train(
        rdd, inputs.k, maxIterations=cfg.max_iter, epsilon=cfg.epsilon,
        initialModel=KMeansModel([list(c) for c in inputs.seeds]),
    )
    theirs = np.asarray([list(c) for c in model.clusterCenters])
    assert np.allclose(ours.centers, theirs, rtol=1e-9, atol=1e-9)


def test_assign_plan_keeps_points_in_place(spark, sf001):
    df = plans.assign_clusters(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The only exchange is the one that removes repeated loads of a line.
    assert plan.count("Exchange hashpartitioning") <= 1


def test_cluster_sizes_share_adds_to_one(spark, sf001):
    rows = plans.cluster_sizes(spark, sf001).collect()
    assert sum(r["share"] for r in rows) == pytest.approx(1.0)
    fit = plans.kmeans_fit(spark, sf001).collect()
    assert len(rows) == len(fit)


def test_cost_per_cluster_adds_to_total_cost(spark, sf001):
    inputs = dataset_inputs(spark, sf001)
    fit = plans.kmeans_fit(spark, sf001).orderBy("cluster_id").collect()
    centers = [r["center"] for r in fit]
    total = km.clustering_cost(inputs.points, centers).first()["cost"]
    per = plans.cost_per_cluster(spark, sf001).collect()
    assert sum(r["sse"] for r in per) == pytest.approx(total, rel=1e-9)


def test_assignment_changes_count_every_point(spark, sf001):
    n = dataset_inputs(spark, sf001).points.count()
    rows = plans.assignment_changes(spark, sf001).collect()
    assert sum(r["n_points"] for r in rows) == n


def test_approx_cost_within_one_percent(spark, sf001):
    exact = plans.clustering_cost(spark, sf001).first()
    approx = plans.approx_clustering_cost(spark, sf001).first()
    assert approx["n_points"] == exact["n_points"]
    assert approx["cost_estimate"] == pytest.approx(exact["cost"], rel=0.01)


def test_score_landed_points_covers_late_half(spark, sf001):
    rows = plans.score_landed_points(spark, sf001).collect()
    n = dataset_inputs(spark, sf001).points.count()
    assert 0 < len(rows) < n


def lloyd(data, centers, max_iter, epsilon):
    """The same fit in plain NumPy: centers, sizes and iterations."""
    for iteration in range(1, max_iter + 1):
        nearest = ((data[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centers))
        new = np.array([data[nearest == j].mean(axis=0) if n else centers[j] for j, n in enumerate(sizes)])
        moved = np.sqrt(((new - centers) ** 2).sum(axis=1)).max()
        centers = new
        if moved <= epsilon:
            break
    return centers, sizes.tolist(), iteration


def test_fit_matches_plain_numpy_for_any_partitioning(spark, sf001):
    inputs = dataset_inputs(spark, sf001)
    cfg = run_config(spark, sf001, inputs.dataset)
    data = np.array([r["features"] for r in inputs.points.select("features").collect()])
    centers, sizes, iterations = lloyd(data, km.collect_centers(inputs.seeds), cfg.max_iter, cfg.epsilon)
    for frame in (inputs.points, inputs.points.repartition(6)):
        fit = km.kmeans_fit(frame, inputs.seeds, cfg.max_iter, cfg.epsilon)
        assert np.allclose(fit.centers, centers, rtol=1e-9, atol=1e-9)
        assert (fit.sizes.tolist(), fit.iterations) == (sizes, iterations)


def test_grouped_fit_handles_groups_of_any_size(spark):
    rows = [("a", [0.0, 0.0]), ("a", [2.0, 0.0]), ("b", [10.0, 10.0]), ("b", [12.0, 10.0]), ("b", [50.0, 50.0])]
    df = spark.createDataFrame(rows, "g string, features array<double>")
    specs = {
        "a": km.FitSpec(np.array([[0.0, 0.0], [5.0, 5.0]]), 10, 0.0),
        "b": km.FitSpec(np.array([[10.0, 10.0], [50.0, 50.0]]), 10, 0.0),
        "c": km.FitSpec(np.array([[1.0, 1.0]]), 10, 0.0),
    }
    together = km.fit_groups(df, specs, group_col="g")
    assert together["a"].centers.tolist() == [[1.0, 0.0], [5.0, 5.0]]
    assert together["b"].centers.tolist() == [[11.0, 10.0], [50.0, 50.0]]
    assert together["c"].centers.tolist() == [[1.0, 1.0]] and together["c"].sizes.tolist() == [0]


def test_arrow_and_native_assignment_agree(spark):
    rng = np.random.default_rng(11)
    data = rng.normal(size=(400, 6)).round(1)
    seeds = np.vstack([data[:30], data[:5]])  # repeated seeds force exact ties
    df = points(spark, data.tolist()).withColumn("row", F.monotonically_increasing_id())
    native = km.assign_clusters(df, seeds, method="native").select("row", "cluster_id", "sq_dist")
    arrow = km.assign_clusters(df.repartition(3), seeds, method="arrow").select("row", "cluster_id", "sq_dist")
    assert sorted(map(tuple, native.collect())) == sorted(map(tuple, arrow.collect()))


@pytest.mark.parametrize("dim, k", [(1, 600), (3, 2000), (20, 700)])
def test_indexed_search_equals_all_distances(dim, k):
    rng = np.random.default_rng(dim)
    centers = rng.normal(size=(k, dim)).round(1)  # rounded, so that distances tie
    centers[k // 2 :: 7] = centers[3]
    centers[5] = 1e9
    data = np.vstack([rng.normal(size=(5000, dim)).round(1), centers[:50], np.full((1, dim), 1e9)])
    found, sq = CenterIndex(centers).find(data)
    expected, expected_sq = nearest(data, centers)
    assert found.tolist() == expected.tolist() and sq.tolist() == expected_sq.tolist()


def test_a_hundred_thousand_centers(spark):
    rng = np.random.default_rng(8)
    centers, data = rng.normal(size=(100_000, 3)), rng.normal(size=(300, 3))
    got = km.assign_clusters(points(spark, data.tolist()), centers).collect()
    for row in got:
        sq = np.cumsum((centers - np.array(row["features"])) ** 2, axis=1)[:, -1]
        assert (row["cluster_id"], row["sq_dist"]) == (sq.argmin(), sq.min())
    assert len(got) == 300


def test_null_points_get_no_cluster_by_either_method(spark):
    df = spark.createDataFrame([(1, [9.0]), (2, None), (3, [1.0])], "row int, features array<double>")
    for method in ("native", "arrow"):
        found = km.assign_clusters(df, [[0.0], [10.0]], method=method).select("row", "cluster_id", "sq_dist")
        assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0), (2, None, None), (3, 0, 1.0)]


def test_epsilon_zero_stops_as_soon_as_assignments_settle(spark):
    rng = np.random.default_rng(21)
    data = rng.normal(size=(600, 12)) * 1e3
    seeds = data[:5]
    _, sizes, iterations = lloyd(data, seeds, 50, 0.0)
    spread = km.kmeans_fit(points(spark, data.tolist()).repartition(7), seeds, 50, 0.0)
    assert spread.converged
    assert (spread.sizes.tolist(), spread.iterations) == (sizes, iterations)


def test_sampled_fit_with_everything_sampled_equals_the_fit(spark, sf001):
    full = plans.kmeans_fit(spark, sf001).orderBy("cluster_id").collect()
    sampled = plans.sampled_kmeans_fit(spark, sf001, fraction=1.0).orderBy("cluster_id").collect()
    assert np.allclose([r["center"] for r in full], [r["center"] for r in sampled], rtol=1e-12)
    assert sampled[0]["n_sampled"] == sum(r["size"] for r in full)


def test_length_check_never_sees_rows_the_caller_filtered_out(spark):
    # A point of the wrong length is filtered out before assignment; a join on
    # the cluster id must not evaluate the assignment on it anyway.
    df = points(spark, [(0, 0), (1, 1), (5, 5), (1, 2, 3)])
    kept = df.filter(F.size("features") == 2)
    a = km.assign_clusters(kept, [[0, 0], [5, 5]])
    means = a.groupBy("cluster_id").agg(F.avg("sq_dist").alias("m"))
    joined = a.join(F.broadcast(means), "cluster_id").filter(F.col("sq_dist") >= 0)
    assert joined.count() == 3


def test_requested_partitions_change_no_result(spark, sf001):
    inputs = dataset_inputs(spark, sf001)
    cfg = run_config(spark, sf001, inputs.dataset)
    spec = {"": km.FitSpec(inputs.seeds, cfg.max_iter, cfg.epsilon)}
    plain = km.fit_groups(inputs.points, spec)[""]
    spread = km.fit_groups(inputs.points, spec, partitions=5)[""]
    assert np.allclose(plain.centers, spread.centers, rtol=1e-12)
    assert plain.sizes.tolist() == spread.sizes.tolist()
    assert plain.iterations == spread.iterations


def test_repeated_passes_run_in_few_tasks(spark):
    many = spark.range(400).repartition(200)
    assert in_few_tasks(many).rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism


def test_nearest_measures_what_is_too_close_to_call():
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(1e6, 2, (5000, 3)))
    centers = np.append(rows[:9], rows[:2], axis=0)
    apart = ((rows[:, None] - centers[None]) ** 2).sum(axis=2)
    best, sq = nearest(rows, centers)
    assert best.tolist() == apart.argmin(axis=1).tolist()
    assert sq.tolist() == apart.min(axis=1).tolist()
