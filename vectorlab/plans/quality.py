"""Judge fitted clusters by how well they are separated."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vectorlab.operators.kernels import in_few_tasks
from vectorlab.operators.quality import silhouettes
from vectorlab.plans.ingest import distinct_parsed
from vectorlab.plans.jobs import fit_all_datasets, fitted_centers, split_points


def clustering_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every configured dataset and report the silhouette of each cluster.

    Returns ``dataset, cluster_id, n_points, silhouette, dataset_silhouette``: the mean over the
    cluster's points (null for an empty one) and over all points of the dataset. Values near 1
    mean well separated clusters; with fewer than two clusters that have points, both are null.
    """
    fitted = fitted_centers(fit_all_datasets(spark, tables_dir))
    schema = "dataset string, cluster_id int, n_points long, silhouette double, dataset_silhouette double"
    if not fitted:
        return spark.createDataFrame([], schema)
    good, _ = split_points(distinct_parsed(spark, tables_dir), {name: c.shape[1] for name, c in fitted.items()})
    points = in_few_tasks(good.select("dataset", "features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = silhouettes(points, fitted, "dataset")
    finally:
        points.unpersist()
    rows = []
    for name, judged in sorted(found.items()):
        for j, (n, total) in enumerate(zip(judged.counts.tolist(), judged.sums.tolist())):
            rows.append((name, j, n, total / n if judged.defined and n else None, judged.mean))
    return spark.createDataFrame(rows, schema)
