"""Native column expressions over ``array<double>`` vectors.

Distances are computed from coordinate differences, summed left to right, so
ties are decided the same way wherever the same two vectors meet.  (The
expanded ``|x|² - 2x·c + |c|²`` form is faster but loses precision and can
change which center is nearest.)
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vectorlab.functions.parsing import all_finite

# Largest number of center coordinates (k times d) embedded in a query plan.
# The plan travels to executors once per stage, like a broadcast, so this
# bounds what every task holds in memory; larger center sets are rejected.
MAX_CENTER_VALUES = 4_000_000


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared coordinate differences of two equal-length arrays."""
    diffs = F.zip_with(_as_col(a), _as_col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def is_usable_vector(col: Column | str) -> Column:
    """True for a non-null, non-empty array with only finite, non-null elements."""
    c = _as_col(col)
    return c.isNotNull() & (F.size(c) > 0) & F.coalesce(all_finite(c), F.lit(False))


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """A literal ``array<array<double>>`` holding the given centers in order."""
    total = sum(len(c) for c in centers)
    if total > MAX_CENTER_VALUES:
        raise ValueError(
            f"{len(centers)} centers hold {total} values, more than the "
            f"{MAX_CENTER_VALUES} that can be shipped with a query plan"
        )
    # One text, which Spark turns into one constant when it plans the query: an expression for
    # each value would make plans of many centers too large.
    return F.from_json(F.lit(json.dumps([list(map(float, c)) for c in centers])), "array<array<double>>")


def nearest_center(features: Column | str, centers: Sequence[Sequence[float]]) -> Column:
    """``struct<sq_dist: double, cluster_id: int>`` of the nearest center.

    Ties go to the lowest cluster id: ``array_min`` orders the structs by
    distance first and id second.  A null point gives null; a point whose
    length differs from the centers' length raises an error instead of
    producing a null distance.
    """
    if not centers:
        raise ValueError("at least one center is needed to assign points")
    dim = len(centers[0])
    feats = _as_col(features)
    lit = centers_literal(centers)
    candidates = F.transform(
        lit,
        lambda c, j: F.struct(
            squared_distance(feats, c).alias("sq_dist"), j.cast("int").alias("cluster_id")
        ),
    )
    checked = F.when(feats.isNull(), F.lit(None).cast("struct<sq_dist:double,cluster_id:int>")).when(
        F.size(feats) == F.lit(dim), F.array_min(candidates)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"point length differs from center length {dim}: "),
                F.size(feats).cast("string"),
            )
        ).cast("struct<sq_dist:double,cluster_id:int>")
    )
    return checked


def project(col: Column | str, dims: Sequence[int]) -> Column:
    """Elements of an array at the given 0-based positions, in that order.

    A null array gives null; a position at or beyond an array's length raises
    an error.
    """
    c = _as_col(col)
    if not dims:
        return F.array().cast("array<double>")
    top = max(dims)
    picked = F.array(*[F.get(c, i) for i in dims])
    return F.when(c.isNull(), F.lit(None).cast("array<double>")).when(
        F.size(c) > F.lit(top), picked
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"coordinate {top} is out of range for a vector of length "),
                F.size(c).cast("string"),
            )
        ).cast("array<double>")
    )
