"""Clustering reports over one dataset of the point and seed tables.

Every function takes the folder holding the tables and an optional dataset
name; by default the dataset with the most point lines is used (ties: the
smallest name).  Points are the dataset's valid, distinct lines whose length
equals the seeds' length; seeds are its seed file in line order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.functions.vectors import nearest_center
from vectorlab.operators import clustering as km
from vectorlab.operators.estimates import estimate_cost
from vectorlab.plans.common import dataset_inputs, read_table, resolve_dataset, run_config
from vectorlab.session import new_work_dir
from vectorlab.sources.sinks import write_table


def checked_config(spark, tables_dir, inputs):
    cfg = run_config(spark, tables_dir, inputs.dataset)
    if cfg.k is not None and cfg.k != inputs.k:
        raise ValueError(
            f"dataset {inputs.dataset!r} asks for k={cfg.k} but has {inputs.k} seeds"
        )
    if not cfg.params_ok():
        raise ValueError(f"dataset {inputs.dataset!r} has an invalid max_iter or epsilon")
    return cfg


def fit_dataset(spark: SparkSession, tables_dir: str, dataset: str | None = None):
    """Inputs, configuration and k-means result of one dataset."""
    inputs = dataset_inputs(spark, tables_dir, dataset)
    cfg = checked_config(spark, tables_dir, inputs)
    result = km.kmeans_fit(inputs.points, inputs.seeds, cfg.max_iter, cfg.epsilon, cfg.k)
    return inputs, cfg, result


def kmeans_fit(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Fitted centers with last-iteration sizes, iteration count and convergence."""
    _, _, result = fit_dataset(spark, tables_dir, dataset)
    return result.to_frame(spark)


def assign_clusters(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Each point's nearest seed and squared distance: ``file_path, line_no, cluster_id, sq_dist``."""
    inputs = dataset_inputs(spark, tables_dir, dataset)
    return km.assign_clusters(inputs.points, inputs.seeds).select(
        "file_path", "line_no", "cluster_id", "sq_dist"
    )


def update_centers(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """One Lloyd update from the seeds: ``cluster_id, center, size``."""
    inputs = dataset_inputs(spark, tables_dir, dataset)
    seeds = km.centers_frame(spark, inputs.seeds)
    assigned = km.assign_clusters(inputs.points.select("features"), inputs.seeds)
    return km.update_centers(assigned, seeds)


def center_shift(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """How far each seed moves in one update, and the epsilon verdict of the dataset's config."""
    inputs = dataset_inputs(spark, tables_dir, dataset)
    cfg = run_config(spark, tables_dir, inputs.dataset)
    seeds = km.centers_frame(spark, inputs.seeds)
    assigned = km.assign_clusters(inputs.points.select("features"), inputs.seeds)
    return km.center_shift(seeds, km.update_centers(assigned, seeds), cfg.epsilon)


def clustering_cost(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """``n_points, cost`` of the dataset's points at its seeds."""
    inputs = dataset_inputs(spark, tables_dir, dataset)
    return km.clustering_cost(inputs.points, inputs.seeds)


def _cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))


def cluster_sizes(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Points per fitted cluster, empty clusters included, with their share of all points."""
    inputs, _, result = fit_dataset(spark, tables_dir, dataset)
    assigned = km.assign_clusters(inputs.points.select("features"), result.centers)
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    sized = _cluster_ids(spark, inputs.k).join(counts, "cluster_id", "left").select(
        "cluster_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_points")
    )
    total = F.sum("n_points").over(_whole())
    return sized.select(
        "cluster_id",
        "n_points",
        F.when(total > 0, F.col("n_points") / total).alias("share"),
    )


def _whole() -> Window:
    """A window over all rows; used only on one-row-per-cluster results."""
    return Window.partitionBy()


def cost_per_cluster(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Within-cluster squared error, size and largest squared distance per fitted cluster."""
    inputs, _, result = fit_dataset(spark, tables_dir, dataset)
    assigned = km.assign_clusters(inputs.points.select("features"), result.centers)
    per = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sq_dist").alias("s"),
        F.max("sq_dist").alias("m"),
    )
    return _cluster_ids(spark, inputs.k).join(per, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("s", F.lit(0.0)).alias("sse"),
        F.col("m").alias("max_sq_dist"),
    )


TRACE_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cost_before", T.DoubleType(), False),
        T.StructField("max_shift", T.DoubleType(), False),
        T.StructField("n_empty", T.IntegerType(), False),
    ]
)


def kmeans_cost_trace(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Cost going into each iteration, the largest center move and the empty clusters."""
    _, _, result = fit_dataset(spark, tables_dir, dataset)
    rows = [(s.iteration, s.cost_before, s.max_shift, s.n_empty) for s in result.trace]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def write_assignments(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Write each point's final cluster as a Parquet table and return it read back.

    Fails if ``output_path`` exists; by default a new folder under the shared
    checkpoint root is used.
    """
    inputs, _, result = fit_dataset(spark, tables_dir, dataset)
    assigned = km.assign_clusters(inputs.points, result.centers).select(
        "file_path", "line_no", "cluster_id", "sq_dist"
    )
    path = output_path or new_work_dir(spark, "assignments")
    write_table(assigned, path)
    return spark.read.parquet(path)


def cluster_outliers(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    factor: float = 9.0,
) -> DataFrame:
    """Points far from their fitted center: squared distance above ``factor`` times the cluster mean.

    Returns ``file_path, line_no, cluster_id, sq_dist, cluster_mean_sq_dist,
    ratio`` for every such point.  The per-cluster means are one row per
    cluster and join back to the points on the cluster id.
    """
    inputs, _, result = fit_dataset(spark, tables_dir, dataset)
    assigned = km.assign_clusters(inputs.points, result.centers).select(
        "file_path", "line_no", "cluster_id", "sq_dist"
    )
    means = assigned.groupBy("cluster_id").agg(F.avg("sq_dist").alias("cluster_mean_sq_dist"))
    # One row per cluster: k rows at most, so broadcasting them is bounded.
    joined = assigned.join(F.broadcast(means), "cluster_id")
    far = joined.filter(F.col("sq_dist") > F.lit(float(factor)) * F.col("cluster_mean_sq_dist"))
    return far.select(
        "file_path",
        "line_no",
        "cluster_id",
        "sq_dist",
        "cluster_mean_sq_dist",
        (F.col("sq_dist") / F.col("cluster_mean_sq_dist")).alias("ratio"),
    )


def assignment_changes(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Points per (nearest seed, nearest fitted center) pair."""
    inputs, _, result = fit_dataset(spark, tables_dir, dataset)
    before = nearest_center(F.col("features"), inputs.seeds.tolist())
    after = nearest_center(F.col("features"), result.centers.tolist())
    pairs = inputs.points.select(
        before["cluster_id"].alias("from_cluster"), after["cluster_id"].alias("to_cluster")
    )
    return pairs.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_points"))


def cluster_members(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Each seed cluster's member points as one list sorted by file path, then line.

    The list of a cluster is a single row by definition, so the largest
    cluster's list is built in one task; partial lists are collected inside
    each partition before the shuffle and the sort runs once per cluster.
    """
    inputs = dataset_inputs(spark, tables_dir, dataset)
    assigned = km.assign_clusters(inputs.points, inputs.seeds)
    return assigned.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("file_path", "line_no"))).alias("members"),
        F.count(F.lit(1)).alias("n_members"),
    )


def score_landed_points(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Assign points landed at or after a cut-off to centers fitted on the points before it.

    The cut-off is the midpoint between the dataset's first and last landing
    time.  Comparing doubled microseconds keeps the midpoint exact.
    """
    name = resolve_dataset(spark, tables_dir, dataset)
    inputs = dataset_inputs(spark, tables_dir, name)
    cfg = checked_config(spark, tables_dir, inputs)
    lines = read_table(spark, tables_dir, "point_lines").filter(F.col("dataset") == F.lit(name))
    bounds = lines.agg(
        F.min(F.unix_micros("landed_at")).alias("lo"), F.max(F.unix_micros("landed_at")).alias("hi")
    ).first()
    landed = lines.select("file_path", "line_no", "landed_at").dropDuplicates(["file_path", "line_no"])
    points = inputs.points.join(landed, ["file_path", "line_no"])
    if bounds["lo"] is None:
        return km.assign_clusters(points, inputs.seeds).select(
            "file_path", "line_no", "landed_at", "cluster_id", "sq_dist"
        )
    doubled = F.unix_micros("landed_at") * F.lit(2)
    cut = F.lit(bounds["lo"] + bounds["hi"])
    training = points.filter(doubled < cut).select("features")
    result = km.kmeans_fit(training, inputs.seeds, cfg.max_iter, cfg.epsilon, cfg.k)
    scoring = points.filter(doubled >= cut)
    return km.assign_clusters(scoring, result.centers).select(
        "file_path", "line_no", "landed_at", "cluster_id", "sq_dist"
    )


def approx_clustering_cost(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    relative_error: float = 0.01,
    sample_fraction: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """``n_points`` exactly and the cost at the seeds within ``relative_error``.

    See ``vectorlab.operators.estimates.estimate_cost``.
    """
    inputs = dataset_inputs(spark, tables_dir, dataset)
    return estimate_cost(inputs.points, inputs.seeds, relative_error, sample_fraction, seed)


def sampled_kmeans_fit(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    fraction: float = 0.25,
    seed: int = 11,
) -> DataFrame:
    """Fit from the seeds on a Bernoulli sample of the dataset's points.

    Same columns as ``kmeans_fit`` plus ``n_sampled``; sizes count sampled points.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    inputs = dataset_inputs(spark, tables_dir, dataset)
    cfg = checked_config(spark, tables_dir, inputs)
    sample = inputs.points.select("features").sample(fraction=fraction, seed=seed)
    result = km.kmeans_fit(sample, inputs.seeds, cfg.max_iter, cfg.epsilon, cfg.k)
    n_sampled = int(np.sum(result.sizes))
    return result.to_frame(spark).withColumn("n_sampled", F.lit(n_sampled).cast("bigint"))
