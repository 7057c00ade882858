"""K-means from caller-supplied starting centers, by Lloyd's iterations.

Public pieces:

* ``assign_clusters`` - nearest-center assignment as a native expression
  (centers travel with the plan; points are never shuffled).
* ``update_centers`` - one Lloyd update as a DataFrame aggregation.
* ``center_shift`` - how far each center moved and the epsilon verdict.
* ``clustering_cost`` - sum of squared distances to the nearest centers.
* ``kmeans_fit`` / ``fit_groups`` - the iterative fit.  Each iteration is one
  Spark job over the persisted points: an Arrow kernel computes per-cluster
  partial sums inside every partition, Spark combines them, and only ``k * d``
  numbers per fitted group come back to the driver to form the next centers.

Rules of the fit (shared by every entry point):

1. The supplied centers are the start and keep their order; k is their number.
2. A negative iteration cap or epsilon is an error; a cap of 0 returns the seeds.
3. Each point goes to its nearest center by Euclidean distance, ties to the
   lowest cluster id; duplicate centers are not merged.
4. A center with no points keeps its place.
5. The fit stops after the cap, or after the first iteration in which every
   center moved a distance of at most epsilon; that update is kept.
6. Points whose length differs from the centers' length fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.functions.vectors import (
    MAX_CENTER_VALUES,
    nearest_center,
    squared_distance,
)
from vectorlab.operators.kernels import (
    ClusterStats,
    assign_batches,
    cluster_statistics,
    in_few_tasks,
    pack_points,
)

# Coordinates of all centers up to which the native expression assigns points faster.
NATIVE_CENTER_VALUES = 1024

CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), True),
    ]
)


def collect_centers(centers: DataFrame | Sequence[Sequence[float]] | np.ndarray) -> np.ndarray:
    """Centers as a ``k x d`` array in cluster-id order.

    A DataFrame must hold ``cluster_id, center`` with ids ``0..k-1``.  Its size
    is checked before anything is collected.
    """
    if isinstance(centers, DataFrame):
        # Two small actions read the centers; keep them so they are computed once.
        kept = centers.select("cluster_id", "center").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            size = kept.agg(
                F.count(F.lit(1)).alias("k"),
                F.coalesce(F.sum(F.size("center")), F.lit(0)).alias("values"),
            ).first()
            if size["values"] > MAX_CENTER_VALUES:
                raise ValueError(
                    f"{size['k']} centers hold {size['values']} values, more than {MAX_CENTER_VALUES}"
                )
            rows = kept.orderBy("cluster_id").collect()
        finally:
            kept.unpersist()
        if [r["cluster_id"] for r in rows] != list(range(len(rows))):
            raise ValueError("cluster ids must run from 0 to k-1")
        values = [list(r["center"]) for r in rows]
    else:
        values = [list(map(float, c)) for c in centers]
    if not values:
        return np.zeros((0, 0))
    dims = {len(v) for v in values}
    if len(dims) != 1:
        raise ValueError("centers differ in length")
    return np.asarray(values, dtype=np.float64)


def centers_frame(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """A ``cluster_id, center`` DataFrame from a ``k x d`` array."""
    rows = [(int(j), [float(v) for v in c]) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, CENTERS_SCHEMA)


def assign_clusters(
    points: DataFrame,
    centers: DataFrame | Sequence[Sequence[float]] | np.ndarray,
    features: str = "features",
    method: str = "auto",
) -> DataFrame:
    """Add ``cluster_id`` and ``sq_dist`` of every point's nearest center.

    Ties go to the lowest cluster id.  No centers is an error, and a point whose
    length differs from the centers' fails the query; a null point gets a null
    cluster and distance.  ``method`` is ``native`` (a JVM expression that Catalyst
    can optimize around), ``arrow`` (a NumPy kernel over Arrow batches with an index
    of the centers) or ``auto``, which takes the first for up to
    ``NATIVE_CENTER_VALUES`` coordinates.  Both give the same assignment.
    """
    c = collect_centers(centers)
    if len(c) == 0:
        raise ValueError("at least one center is needed to assign points")
    if method not in ("auto", "native", "arrow"):
        raise ValueError("method must be auto, native or arrow")
    if method == "arrow" or (method == "auto" and c.size > NATIVE_CENTER_VALUES):
        return assign_batches(points, c, features)
    best = nearest_center(F.col(features), c.tolist())
    # The assignment leaves through a one-row generator.  Filters that later
    # code puts on the cluster id (a join key, for instance) then stay above
    # it, so the length check only ever sees rows that passed the caller's
    # own filters.
    one_row = F.array(F.struct(best.alias("_best")))
    return points.select(*points.columns, F.inline(one_row)).select(
        *[x for x in points.columns],
        F.col("_best.cluster_id").alias("cluster_id"),
        F.col("_best.sq_dist").alias("sq_dist"),
    )


def coordinate_sums(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per group, the sum of each coordinate: ``keys, pos, total``.

    Exploding happens inside the scan's stage and partial aggregation combines
    positions before the shuffle, so only ``groups x d`` rows per partition move.
    """
    exploded = df.select(*keys, F.posexplode(col).alias("pos", "v"))
    return exploded.groupBy(*keys, "pos").agg(F.sum("v").alias("total"))


def update_centers(assigned: DataFrame, centers: DataFrame, features: str = "features") -> DataFrame:
    """One Lloyd update: ``cluster_id, center, size``.

    Each center becomes the coordinate-wise mean of its assigned points; a
    center with no points keeps its place with size 0.
    """
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    sums = coordinate_sums(assigned, ["cluster_id"], features)
    vectors = sums.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("_parts")
    )
    means = sizes.join(vectors, "cluster_id").select(
        "cluster_id",
        "size",
        F.transform("_parts", lambda p: p["total"] / F.col("size")).alias("mean"),
    )
    return (
        centers.select("cluster_id", "center")
        .join(means, "cluster_id", "left")
        .select(
            "cluster_id",
            F.coalesce(F.col("mean"), F.col("center")).alias("center"),
            F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        )
    )


def center_shift(old: DataFrame, new: DataFrame, epsilon: float) -> DataFrame:
    """``cluster_id, sq_shift, converged`` for two center sets joined on id.

    ``converged`` is one verdict for all rows: every ``sq_shift <= epsilon^2``.
    """
    if epsilon is None or epsilon < 0:
        raise ValueError("epsilon must be a non-negative number")
    joined = old.select("cluster_id", F.col("center").alias("_old")).join(
        new.select("cluster_id", F.col("center").alias("_new")), "cluster_id"
    )
    shifted = joined.select("cluster_id", squared_distance("_old", "_new").alias("sq_shift"))
    everything = Window.partitionBy()
    return shifted.select(
        "cluster_id",
        "sq_shift",
        F.bool_and(F.col("sq_shift") <= F.lit(float(epsilon) ** 2)).over(everything).alias("converged"),
    )


def clustering_cost(
    points: DataFrame,
    centers: DataFrame | Sequence[Sequence[float]] | np.ndarray,
    features: str = "features",
) -> DataFrame:
    """One row: ``n_points`` and ``cost``, the sum of squared nearest-center distances."""
    assigned = assign_clusters(points.select(features), centers, features)
    return assigned.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost"),
    )


@dataclass
class TraceStep:
    iteration: int
    cost_before: float
    max_shift: float
    n_empty: int


@dataclass
class KMeansResult:
    """Outcome of a fit: final centers, last assignment sizes and the trace."""

    centers: np.ndarray
    sizes: np.ndarray
    iterations: int
    converged: bool
    trace: list[TraceStep] = field(default_factory=list)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``cluster_id, center, size, iterations, converged`` one row per cluster."""
        rows = [
            (j, [float(v) for v in c], int(self.sizes[j]), self.iterations, self.converged)
            for j, c in enumerate(self.centers)
        ]
        return spark.createDataFrame(rows, FIT_SCHEMA)


FIT_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), True),
        T.StructField("size", T.LongType(), False),
        T.StructField("iterations", T.IntegerType(), False),
        T.StructField("converged", T.BooleanType(), False),
    ]
)


@dataclass
class FitSpec:
    """Starting point and stopping rules of one group's fit; ``group`` is by default the spec's label."""

    centers: np.ndarray
    max_iter: int
    epsilon: float
    start_iteration: int = 0
    group: str | None = None


def check_fit_parameters(max_iter, epsilon) -> None:
    if max_iter is None or max_iter < 0:
        raise ValueError("max_iter must be a non-negative integer")
    if epsilon is None or np.isnan(epsilon) or epsilon < 0:
        raise ValueError("epsilon must be a non-negative number")


IterationHook = Callable[[int, Mapping[str, KMeansResult]], None]


def fit_groups(
    points: DataFrame,
    specs: Mapping[str, FitSpec],
    group_col: str | None = None,
    features: str = "features",
    on_iteration: IterationHook | None = None,
    partitions: int | None = None,
    release: DataFrame | None = None,
) -> dict[str, KMeansResult]:
    """Fit k-means for many groups of points at once.

    ``specs`` maps a group label (a value of ``group_col``) to its starting
    centers and stopping rules; without a group column every spec is a separate
    fit over all points, such as one fit per epsilon.  Several specs may also fit one
    group, each under a label of its own.

    All groups share one Spark job per iteration, whatever their sizes, and a
    dataset holding most of the rows is spread over every partition.  Only the
    partial sums of each partition are shuffled.

    ``on_iteration(i, results)`` runs after every completed iteration with the
    state of the groups that took part in it, for logging or durable records.
    ``partitions``, when given, is the parallelism of the iterations; otherwise
    the partitions they come in are joined to a few for each core.  ``release`` is a
    cached table that the points are read from; it is given up before the first
    iteration, so that it takes no memory from the points.
    """
    for spec in specs.values():
        check_fit_parameters(spec.max_iter, spec.epsilon)
        if len(spec.centers) == 0:
            raise ValueError("at least one starting center is needed")
    cols = [features] if group_col is None else [group_col, features]
    data = points.select(*cols)
    if group_col is not None:
        data = data.filter(F.col(group_col).isin(sorted({spec.group or g for g, spec in specs.items()})))
    if partitions is not None:
        if partitions < 1:
            raise ValueError("partitions must be positive")
        data = data.repartition(partitions)
    if partitions is not None or not points.is_cached:
        # In a fixed order, a second run adds the same numbers to the same last digit.
        data = data.sortWithinPartitions(*cols)
    if partitions is None:
        data = in_few_tasks(data)
    # Every iteration reads the points, so they are kept in the form that is read fastest.
    dims = {None if group_col is None else spec.group or g: np.shape(spec.centers)[1] for g, spec in specs.items()}
    data = pack_points(data, dims, group_col, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if release is not None:
            data.count()  # from here on the points are cached themselves
            release.unpersist()
        return _lloyd_loop(data, specs, group_col, features, on_iteration)
    finally:
        data.unpersist()


def _advance(prev: KMeansResult, st: ClusterStats, spec: FitSpec, iteration: int) -> KMeansResult:
    """One Lloyd update from the statistics of the previous centers."""
    old = prev.centers
    counts = st.counts
    new = np.where(counts[:, None] > 0, st.sums / np.maximum(counts, 1)[:, None], old)
    diff = new - old
    sq_shift = (diff * diff).sum(axis=1)
    step = TraceStep(
        iteration,
        float(st.sse.sum()),
        float(np.sqrt(sq_shift.max())) if len(sq_shift) else 0.0,
        int((counts == 0).sum()),
    )
    converged = bool(np.all(sq_shift <= spec.epsilon**2))
    return KMeansResult(new, counts, iteration, converged, prev.trace + [step])


def _lloyd_loop(data, specs, group_col, features, on_iteration) -> dict[str, KMeansResult]:
    results: dict[str, KMeansResult] = {}
    active: set[str] = set()
    for g, spec in specs.items():
        c = np.asarray(spec.centers, dtype=np.float64)
        results[g] = KMeansResult(c, np.zeros(len(c), dtype=np.int64), spec.start_iteration, False)
        if spec.start_iteration < spec.max_iter:
            active.add(g)
    # Groups that never iterate still report the sizes at their starting centers.
    idle = [g for g in specs if g not in active]
    if idle:
        stats = _stats(data, {g: results[g].centers for g in idle}, specs, group_col, features)
        for g in idle:
            results[g].sizes = stats[g].counts
    iteration = min((specs[g].start_iteration for g in active), default=0)
    while active:
        iteration += 1
        running = {g for g in active if specs[g].start_iteration < iteration}
        stats = _stats(data, {g: results[g].centers for g in running}, specs, group_col, features)
        for g in running:
            results[g] = _advance(results[g], stats[g], specs[g], iteration)
            if results[g].converged or iteration >= specs[g].max_iter:
                active.discard(g)
        if on_iteration is not None:
            on_iteration(iteration, {g: results[g] for g in running})
    return results


def _stats(data, centers, specs, group_col, features) -> dict[str, ClusterStats]:
    if group_col is None:
        return cluster_statistics(data, centers, None, features)
    groups = {g: specs[g].group or g for g in centers}
    subset = data.filter(F.col(group_col).isin(sorted(set(groups.values()))))
    return cluster_statistics(subset, centers, group_col, features, groups)


def kmeans_fit(
    points: DataFrame,
    centers: DataFrame | Sequence[Sequence[float]] | np.ndarray,
    max_iter: int,
    epsilon: float,
    k: int | None = None,
    features: str = "features",
    partitions: int | None = None,
    release: DataFrame | None = None,
) -> KMeansResult:
    """Fit k-means on ``points`` starting from ``centers``.

    ``k``, when given, must equal the number of centers.  ``partitions`` is
    the parallelism of distributed iterations and ``release`` a cached table that is
    no longer needed then (see ``fit_groups``).  See the module docstring for the rules.
    """
    check_fit_parameters(max_iter, epsilon)
    c = collect_centers(centers)
    if len(c) == 0:
        raise ValueError("at least one starting center is needed")
    if k is not None and k != len(c):
        raise ValueError(f"k is {k} but {len(c)} starting centers were given")
    return fit_groups(
        points, {"": FitSpec(c, max_iter, epsilon)}, None, features, partitions=partitions, release=release
    )[""]
