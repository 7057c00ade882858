"""Sample-based estimates with a checked error bound.

``estimate_cost`` estimates the clustering cost from a Bernoulli sample of the
points.  The sample mean of the squared distances and its standard error give
a confidence interval for the total; when the interval is wider than the
requested relative error, the exact sum is computed instead, so the answer is
always within the bound (with the z-score's confidence for the sampled path).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.operators.clustering import assign_clusters

COST_ESTIMATE_SCHEMA = T.StructType(
    [
        T.StructField("n_points", T.LongType(), False),
        T.StructField("cost_estimate", T.DoubleType(), False),
    ]
)

# Two-sided z-score for a 99.9% confidence interval.
_Z = 3.29


def estimate_cost(
    points: DataFrame,
    centers: np.ndarray,
    relative_error: float = 0.01,
    sample_fraction: float = 0.1,
    seed: int = 7,
    features: str = "features",
) -> DataFrame:
    """``n_points`` (exact) and ``cost_estimate`` within ``relative_error`` of the cost."""
    if not 0 < sample_fraction <= 1:
        raise ValueError("sample_fraction must be in (0, 1]")
    spark = points.sparkSession
    flagged = points.select(features).withColumn(
        "_in_sample", F.rand(seed) < F.lit(sample_fraction)
    )
    assigned = assign_clusters(flagged, centers, features)
    # One pass counts every point and measures only the sampled ones.
    sampled_sq = F.when(F.col("_in_sample"), F.col("sq_dist"))
    stats = assigned.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(sampled_sq).alias("m"),
        F.sum(sampled_sq).alias("s"),
        F.sum(sampled_sq * sampled_sq).alias("ss"),
    ).first()
    n, m = stats["n"], stats["m"]
    estimate = None
    if m > 1 and stats["s"]:
        mean = stats["s"] / m
        var = max(stats["ss"] / m - mean * mean, 0.0) * m / (m - 1)
        # Finite-population standard error of the estimated total n * mean.
        se_total = n * math.sqrt(var / m * max(1.0 - m / n, 0.0))
        total = n * mean
        if total > 0 and _Z * se_total <= relative_error * total:
            estimate = total
    if estimate is None:
        exact = assign_clusters(points.select(features), centers, features).agg(
            F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost")
        ).first()
        estimate = float(exact["cost"])
    return spark.createDataFrame([(int(n), float(estimate))], COST_ESTIMATE_SCHEMA)
