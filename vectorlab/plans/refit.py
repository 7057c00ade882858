"""Refit a dataset every week as its points land, from the centers of the week before."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.functions.parsing import STATUS_OK
from vectorlab.operators import clustering as km
from vectorlab.plans.clustering import checked_config
from vectorlab.plans.common import dataset_inputs
from vectorlab.plans.ingest import distinct_parsed
from vectorlab.plans.jobs import fingerprint
from vectorlab.session import path_exists, stable_work_dir
from vectorlab.sources.sinks import write_table

_MONDAY = date(1969, 12, 29)  # of the week that holds the first day of Unix time
_COLUMNS = "week_start date, cluster_id int, center array<double>, size long, iterations int, converged boolean"


def week_number(time: str) -> F.Column:
    """Weeks from Monday to Sunday in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / (86_400 * 1_000_000))
    return F.floor((days + 3) / 7)


def kmeans_weekly_refit_job(
    spark: SparkSession, tables_dir: str, dataset: str | None = None, state_root: str | None = None
) -> DataFrame:
    """Fit all points landed up to the end of each week, starting where the week before ended.

    Returns ``week_start, cluster_id, center, size, iterations, converged`` for each week in
    which points landed. The first week starts from the dataset's seeds. Each week's centers
    are kept under ``state_root`` (by default a folder of the shared checkpoint root) with a
    fingerprint of what they were fitted from, so the next run fits only weeks with new points.
    """
    inputs = dataset_inputs(spark, tables_dir, dataset)
    cfg = checked_config(spark, tables_dir, inputs)
    parsed = distinct_parsed(spark, tables_dir, inputs.dataset)
    usable = parsed.where((F.col("status") == STATUS_OK) & (F.size("features") == inputs.dim))
    points = usable.select("file_path", "line_no", "features", week_number("landed_at").alias("week"))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    root, centers, n_points, digest, written = state_root or stable_work_dir(spark, "weekly-refits"), inputs.seeds, 0, 0, []
    try:
        line = F.xxhash64("file_path", "line_no", "features")
        weeks = points.groupBy("week").agg(F.count("*").alias("n"), F.bit_xor(line).alias("digest")).orderBy("week").collect()
        for week, n, change in weeks:
            n_points, digest = n_points + n, digest ^ change
            start = _MONDAY + timedelta(weeks=week)
            path = f"{root}/{start}-{fingerprint(inputs.dataset, centers, cfg, (n_points, digest))}"
            if not path_exists(spark, f"{path}/_SUCCESS"):
                landed = points.where(F.col("week") <= week).select("features")
                result = km.kmeans_fit(landed, centers, cfg.max_iter, cfg.epsilon, cfg.k).to_frame(spark)
                write_table(result.select(F.lit(start).alias("week_start"), "*"), path)
            kept = spark.read.parquet(path).orderBy("cluster_id").collect()
            centers = np.array([r.center for r in kept])
            written.append(path)
    finally:
        points.unpersist()
    return spark.read.schema(_COLUMNS).parquet(*written) if written else spark.createDataFrame([], _COLUMNS)
