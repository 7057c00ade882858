"""The plane in which points spread most, to draw vectors of any length."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.operators.aggregates import mean_vector_by_key, vector_sum_by_key
from vectorlab.operators.kernels import matrix, rows_by_label
from vectorlab.operators.nearest import CenterIndex


@dataclass
class Plane:
    """A plane through ``origin`` along one or two perpendicular unit directions."""

    origin: np.ndarray
    directions: np.ndarray

    @classmethod
    def of_scatter(cls, origin: np.ndarray, scatter: np.ndarray) -> Plane:
        """The widest plane of points with this mean and these sums of coordinate products.

        A direction's largest coordinate by absolute value is positive.
        """
        _, vectors = np.linalg.eigh(scatter)  # by growing spread
        widest = vectors.T[::-1][:2]
        largest = np.abs(widest).argmax(axis=1)
        return cls(origin, widest * np.where(widest[np.arange(len(widest)), largest] < 0, -1.0, 1.0)[:, None])

    def place(self, points: np.ndarray) -> np.ndarray:
        """The two coordinates of each point in the plane; the second is 0 for vectors of length 1."""
        found = (points - self.origin) @ self.directions.T
        return np.hstack([found, np.zeros((len(points), 2 - found.shape[1]))])


def widest_planes(points: DataFrame, group_col: str, features: str = "features") -> dict[str, Plane]:
    """The widest plane of every group's points, which must share a length within a group.

    The points are read twice, for their means and then for the products of their differences
    from these. Tasks add up products, so ``d`` rows of ``d`` numbers a group and task are shuffled.
    """
    data = points.select(F.col(group_col).alias("grp"), F.col(features).alias("features"))
    means = {r["grp"]: np.array(r["mean"]) for r in mean_vector_by_key(data, ["grp"]).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatters: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, rows in rows_by_label(batch.column(0)).items():
                apart = matrix(batch.column(1).take(pa.array(rows)), len(means[group])) - means[group]
                scatters[group] = scatters.get(group, 0) + apart.T @ apart
        for group, scatter in scatters.items():
            columns = [pa.array([group] * len(scatter)), pa.array(range(len(scatter)), pa.int32()), pa.array(scatter.tolist())]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "coordinate", "features"])

    partial = data.mapInArrow(run, "grp string, coordinate int, features array<double>")
    scatters = {group: np.zeros((len(mean), len(mean))) for group, mean in means.items()}
    for row in vector_sum_by_key(partial, ["grp", "coordinate"]).collect():
        scatters[row["grp"]][row["coordinate"]] = row["total"]
    return {group: Plane.of_scatter(means[group], scatter) for group, scatter in scatters.items()}


def place_points(
    points: DataFrame, centers: Mapping[str, np.ndarray], planes: Mapping[str, Plane], group_col: str, features: str = "features"
) -> DataFrame:
    """Put ``cluster_id``, the nearest center of its group, and ``x, y`` in place of each vector."""
    indexes = {group: CenterIndex(c) for group, c in centers.items()}
    kept = [f for f in points.schema.fields if f.name != features]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, placed = np.zeros(len(batch), dtype=np.int32), np.zeros((len(batch), 2))
            for group, rows in rows_by_label(batch.column(group_col)).items():
                part = matrix(batch.column(features).take(pa.array(rows)), indexes[group].centers.shape[1])
                near[rows], _ = indexes[group].find(part)
                placed[rows] = planes[group].place(part)
            found = {"cluster_id": near, "x": placed[:, 0], "y": placed[:, 1]}
            columns = [batch.column(f.name) for f in kept] + [pa.array(v) for v in found.values()]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + list(found))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return points.mapInArrow(run, f"{schema}, cluster_id int, x double, y double")
