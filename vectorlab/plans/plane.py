"""Draw fitted clusters: points and centers in the plane in which the points spread most."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vectorlab.operators.kernels import in_few_tasks
from vectorlab.operators.plane import place_points, widest_planes
from vectorlab.plans.ingest import distinct_parsed
from vectorlab.plans.jobs import fit_all_datasets, fitted_centers, split_points
from vectorlab.session import stable_work_dir
from vectorlab.sources.sinks import write_center_files


def points_plane_job(spark: SparkSession, tables_dir: str, plane_root: str | None = None) -> DataFrame:
    """Fit every configured dataset and place its points in their widest plane.

    Returns ``dataset, file_path, line_no, cluster_id, x, y``: the point's nearest center and its
    difference from the mean point, along the direction of most variance and along the next one
    perpendicular to it. The centers' ``x`` and ``y`` are written to ``<plane_root>/<dataset>.txt``,
    by default in the folder ``planes`` of the shared checkpoint root, in place of earlier files.
    """
    fitted = fitted_centers(fit_all_datasets(spark, tables_dir))
    if not fitted:
        return spark.createDataFrame([], "dataset string, file_path string, line_no long, cluster_id int, x double, y double")
    good, _ = split_points(distinct_parsed(spark, tables_dir), {name: c.shape[1] for name, c in fitted.items()})
    points = in_few_tasks(good.select("dataset", "features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        planes = widest_planes(points, "dataset")
    finally:
        points.unpersist()
    root = plane_root or stable_work_dir(spark, "planes")
    write_center_files(spark, [(plane.place(fitted[name]), f"{root}/{name}.txt") for name, plane in sorted(planes.items())])
    return place_points(good, fitted, planes, "dataset")
