"""Arrow batch kernels for the Lloyd iteration.

A Lloyd iteration needs, for every cluster, the count, coordinate sums and
squared-distance statistics of the points nearest to it.  The kernel computes
these per partition with NumPy over Arrow batches and emits at most
one small row per cluster and partition, so points never leave their partition and
only the per-cluster partial sums are shuffled and combined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vectorlab.operators.nearest import CenterIndex

TASKS_PER_CORE = 3

STATS_SCHEMA = (
    "grp string, cluster_id int, part int, total array<double>, n bigint, sse double, max_sq double"
)
_STATS_ARROW = pa.schema(
    [
        ("grp", pa.string()),
        ("cluster_id", pa.int32()),
        ("part", pa.int32()),
        ("total", pa.list_(pa.float64())),
        ("n", pa.int64()),
        ("sse", pa.float64()),
        ("max_sq", pa.float64()),
    ]
)


def matrix(features: pa.Array | np.ndarray, dim: int) -> np.ndarray:
    if isinstance(features, np.ndarray):
        if features.shape[1] != dim:
            raise ValueError(f"a point's length differs from the center length {dim}")
        return features
    lengths = pc.list_value_length(features)
    if len(features) and (
        pc.min(lengths).as_py() != dim or pc.max(lengths).as_py() != dim
    ):
        raise ValueError(f"a point's length differs from the center length {dim}")
    values = features.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(features), dim)


class _Accumulator:
    def __init__(self, index: CenterIndex):
        k, d = index.centers.shape
        self.index = index
        self.sums = np.zeros((k, d))
        self.counts = np.zeros(k, dtype=np.int64)
        self.sse = np.zeros(k)
        self.max_sq = np.full(k, -np.inf)

    def add(self, points: np.ndarray) -> None:
        if points.shape[0] == 0:
            return
        k, d = self.index.centers.shape
        best, best_sq = self.index.find(points)
        self.counts += np.bincount(best, minlength=k)
        self.sse += np.bincount(best, weights=best_sq, minlength=k)
        np.maximum.at(self.max_sq, best, best_sq)
        for t in range(d):
            self.sums[:, t] += np.bincount(best, weights=points[:, t], minlength=k)

    def rows(self, group: str, part: int) -> list[dict]:
        """One row for each cluster that has points."""
        return [
            {
                "grp": group,
                "cluster_id": int(j),
                "part": part,
                "total": self.sums[j].tolist(),
                "n": int(self.counts[j]),
                "sse": float(self.sse[j]),
                "max_sq": float(self.max_sq[j]),
            }
            for j in np.nonzero(self.counts)[0]
        ]


def rows_by_label(labels: pa.Array) -> dict[str, np.ndarray]:
    """The positions of each label, found by number instead of comparing strings."""
    coded = labels.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    return dict(zip(coded.dictionary.to_pylist(), np.split(order, ends[:-1])))


def in_few_tasks(points: DataFrame) -> DataFrame:
    """The points in at most ``TASKS_PER_CORE`` partitions a core, for data that is read many times.

    A pass over hundreds of small partitions takes longer to start its tasks than to run them.
    """
    return points.coalesce(TASKS_PER_CORE * points.sparkSession.sparkContext.defaultParallelism)


def pack_points(points: DataFrame, dims: Mapping[str | None, int], group_col: str | None, features: str) -> DataFrame:
    """Put points side by side: a row for each group and batch, with all its values as bytes.

    Repeated passes over the points then handle no single values. ``cluster_statistics`` takes
    such rows in place of points and returns the same. ``dims`` is the length of each group's
    points, under ``None`` without a group column.
    """
    names = [features, "dim"] if group_col is None else [group_col, features, "dim"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, part in _parts(batch, group_col, features):
                if len(part):
                    block = matrix(part, dims[group])
                    columns = [pa.array([block.tobytes()], pa.binary()), pa.array([dims[group]], pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns if group_col is None else [pa.array([group]), *columns], names)

    label = "" if group_col is None else f"`{group_col}` string, "
    return points.mapInArrow(run, f"{label}`{features}` binary, dim int")


def _parts(batch: pa.RecordBatch, group_col: str | None, features: str) -> Iterator[tuple[str | None, pa.Array | np.ndarray]]:
    """The points of each group in a batch, packed or not; without a group column, of ``None``."""
    column = batch.column(features)
    if pa.types.is_binary(column.type):
        groups = [None] * len(batch) if group_col is None else batch.column(group_col).to_pylist()
        for group, dim, block in zip(groups, batch.column("dim").to_pylist(), column):
            yield group, np.frombuffer(block.as_buffer()).reshape(-1, dim)
    elif group_col is None:
        yield None, column
    else:
        for group, rows in rows_by_label(batch.column(group_col)).items():
            yield group, column.take(pa.array(rows))


def _stats_kernel(
    centers: Mapping[str, np.ndarray], group_col: str | None, features: str, groups: Mapping[str, str] | None = None
):
    indexes = {g: CenterIndex(c) for g, c in centers.items()}
    # Without a group column every center set sees every point.
    measured: dict[str | None, list[str]] = {}
    for g in centers:
        measured.setdefault(None if group_col is None else (groups or {}).get(g, g), []).append(g)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[str, _Accumulator] = {}
        for batch in batches:
            for group, part in _parts(batch, group_col, features):
                if group not in measured:
                    raise ValueError(f"no centers were given for group {group!r}")
                for g in measured[group]:
                    acc = accs.get(g)
                    if acc is None:
                        acc = accs[g] = _Accumulator(indexes[g])
                    acc.add(matrix(part, indexes[g].centers.shape[1]))
        number = TaskContext.get().partitionId()
        rows = [row for g, acc in accs.items() for row in acc.rows(g, number)]
        yield pa.RecordBatch.from_pylist(rows, schema=_STATS_ARROW)

    return run


def _add_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add rows that follow each other and have one group and cluster."""
    held = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            row["total"] = np.array(row["total"])
            if held is not None and (held["grp"], held["cluster_id"]) == (row["grp"], row["cluster_id"]):
                for name in ("total", "n", "sse"):
                    held[name] = held[name] + row[name]
                held["max_sq"] = max(held["max_sq"], row["max_sq"])
            else:
                done += [held] if held is not None else []
                held = row
        yield pa.RecordBatch.from_pylist(done, schema=_STATS_ARROW)
    if held is not None:
        yield pa.RecordBatch.from_pylist([held], schema=_STATS_ARROW)


def assign_batches(df: DataFrame, centers: np.ndarray, features: str = "features") -> DataFrame:
    """Append ``cluster_id`` and ``sq_dist`` of each row's nearest center, batch by batch.

    The same distances and tie rule as the native expression, computed with
    NumPy over Arrow batches; worth it when ``k * d`` is large, where the
    native expression evaluates ``k * d`` lambda calls per row.  Many centers
    are searched through an index, which is built here and sent with the task.
    """
    schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("sq_dist", T.DoubleType()),
        ]
    )
    dim, index = centers.shape[1], CenterIndex(centers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feats = batch.column(features)
            # Null points take no part and get a null cluster.
            known = feats.is_valid()
            best, best_sq = index.find(matrix(feats.filter(known), dim))
            row = pc.if_else(known, pc.subtract(pc.cumulative_sum(known.cast(pa.int64())), 1), None)
            found = [pa.array(best, pa.int32()).take(row), pa.array(best_sq, pa.float64()).take(row)]
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + found,
                names=list(batch.schema.names) + ["cluster_id", "sq_dist"],
            )

    return df.mapInArrow(run, schema)


@dataclass
class ClusterStats:
    """Per-cluster statistics of one group's points against its centers."""

    sums: np.ndarray
    counts: np.ndarray
    sse: np.ndarray
    max_sq: np.ndarray

    @classmethod
    def empty(cls, k: int, d: int) -> ClusterStats:
        return cls(np.zeros((k, d)), np.zeros(k, dtype=np.int64), np.zeros(k), np.full(k, np.nan))


def cluster_statistics(
    points: DataFrame,
    centers: Mapping[str, np.ndarray],
    group_col: str | None = None,
    features: str = "features",
    groups: Mapping[str, str] | None = None,
) -> dict[str, ClusterStats]:
    """Count, coordinate sums, squared-error sum and largest squared distance per cluster.

    ``centers`` maps a group label (a value of ``group_col``) to a ``k x d``
    array.  Without a group column every center set is measured against all
    points, which lets several fits share one pass.  So do several center sets of one
    group: ``groups`` names the group of labels that are no group themselves.  One Spark job: the kernel
    sends one row per partition and cluster, those of a cluster are added as they
    arrive, and one row per cluster reaches the driver.
    """
    cols = [features] if group_col is None else [group_col, features]
    if points.schema[features].dataType == T.BinaryType():
        cols.append("dim")
    kernel = _stats_kernel(dict(centers), group_col, features, groups)
    partial = points.select(*cols).mapInArrow(kernel, STATS_SCHEMA)
    # Partial sums are added in the order of their partitions, so the same points always
    # give the same total; an iteration that keeps every assignment then reproduces its
    # centers exactly, which the epsilon-zero stopping rule relies on.
    ordered = partial.repartition("grp", "cluster_id").sortWithinPartitions("grp", "cluster_id", "part")
    out = {g: ClusterStats.empty(*c.shape) for g, c in centers.items()}
    for row in ordered.mapInArrow(_add_partials, STATS_SCHEMA).collect():
        st, j = out[row["grp"]], row["cluster_id"]
        st.sums[j], st.counts[j], st.sse[j], st.max_sq[j] = row["total"], row["n"], row["sse"], row["max_sq"]
    return out
