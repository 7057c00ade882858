"""Row-wise vector operators on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vectorlab.functions.vectors import project


def project_dims(df: DataFrame, col: str = "features", dims: Sequence[int] = (0, 1)) -> DataFrame:
    """Narrow ``col`` to the given 0-based coordinates, in that order (repeats allowed).

    A coordinate at or beyond a vector's length fails the query.
    """
    if any(i < 0 for i in dims):
        raise ValueError("coordinate indices must be non-negative")
    return df.withColumn(col, project(col, list(dims)))
