"""DataFrame operators: clustering, vector aggregation, keyed records."""

from vectorlab.operators.aggregates import (
    map_vector_batches,
    mean_vector_by_key,
    profile_vectors,
    vector_sum,
    vector_sum_by_key,
    with_vector_total,
)
from vectorlab.operators.clustering import (
    FitSpec,
    KMeansResult,
    assign_clusters,
    center_shift,
    centers_frame,
    clustering_cost,
    collect_centers,
    fit_groups,
    kmeans_fit,
    update_centers,
)
from vectorlab.operators.estimates import estimate_cost
from vectorlab.operators.records import (
    gather_by_key,
    gather_by_key_chunked,
    last_match_elapsed,
    mean_elapsed,
)
from vectorlab.operators.vectors import project_dims

__all__ = [
    "FitSpec",
    "KMeansResult",
    "assign_clusters",
    "center_shift",
    "centers_frame",
    "clustering_cost",
    "collect_centers",
    "estimate_cost",
    "fit_groups",
    "kmeans_fit",
    "map_vector_batches",
    "mean_vector_by_key",
    "profile_vectors",
    "project_dims",
    "update_centers",
    "vector_sum",
    "vector_sum_by_key",
    "with_vector_total",
]
