"""Element-wise vector aggregation: the reduce and broadcast halves of an all-reduce.

``vector_sum_by_key`` explodes each array into ``(position, value)`` pairs
inside the scan's stage and sums them per ``(keys, position)``; Spark's
partial aggregation combines a partition's rows before the shuffle, so at most
``groups x d`` rows per partition are exchanged however many vectors there
are, and a group holding most of the rows is spread over every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.functions.parsing import all_finite
from vectorlab.functions.vectors import MAX_CENTER_VALUES

RAGGED_MODES = ("fail", "truncate")


def vector_sum_by_key(
    df: DataFrame,
    keys: Sequence[str],
    col: str = "features",
    ragged: str = "fail",
) -> DataFrame:
    """Per group: ``keys, total, n_vectors``, the element-wise sum of ``col``.

    ``ragged="fail"`` makes arrays of unequal length (empty ones included) an
    error; ``ragged="truncate"`` sums the positions present in every array,
    so any empty array gives an empty total.  Null arrays are skipped.  With no
    keys the result is one row, an empty total when there is no input.
    """
    if ragged not in RAGGED_MODES:
        raise ValueError(f"ragged must be one of {RAGGED_MODES}")
    keys = list(keys)
    rows = df.filter(F.col(col).isNotNull())
    exploded = rows.select(*keys, F.posexplode_outer(col).alias("pos", "v"))
    per_pos = exploded.groupBy(*keys, "pos").agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("c")
    )
    pos = F.col("pos")
    groups = per_pos.groupBy(*keys).agg(
        # Rows with an empty array appear once with a null position; every
        # other row appears exactly once at position 0.
        F.sum(F.when(pos.isNull() | (pos == 0), F.col("c"))).alias("n_vectors"),
        F.sum(F.when(pos.isNull(), F.col("c"))).alias("_n_empty"),
        F.min(F.when(pos.isNotNull(), F.col("c"))).alias("_cmin"),
        F.max(F.when(pos.isNotNull(), F.col("c"))).alias("_cmax"),
        F.array_sort(
            F.collect_list(F.when(pos.isNotNull(), F.struct("pos", "s", "c")))
        ).alias("_parts"),
    )
    n = F.coalesce(F.col("n_vectors"), F.lit(0)).cast("bigint")
    if ragged == "fail":
        is_ragged = (F.col("_cmin") != F.col("_cmax")) | (
            (F.coalesce(F.col("_n_empty"), F.lit(0)) > 0) & F.col("_cmax").isNotNull()
        )
        total = F.when(
            F.coalesce(is_ragged, F.lit(False)),
            F.raise_error(F.lit("vectors of unequal length cannot be summed")).cast("array<double>"),
        ).otherwise(F.transform("_parts", lambda p: p["s"]))
    else:
        kept = F.filter("_parts", lambda p: p["c"] == n)
        total = F.transform(kept, lambda p: p["s"])
    return groups.select(*keys, total.alias("total"), n.alias("n_vectors"))


def vector_sum(df: DataFrame, col: str = "features", ragged: str = "fail") -> DataFrame:
    """One row: ``total, n_vectors`` over the whole column (see ``vector_sum_by_key``)."""
    return vector_sum_by_key(df, [], col, ragged)


def with_vector_total(
    df: DataFrame, keys: Sequence[str], col: str = "features", total_col: str = "total"
) -> DataFrame:
    """Give every row its group's element-wise total: the broadcast half of an all-reduce.

    The totals (one row per group) are joined back on the keys; Spark
    broadcasts them when their measured size is under its broadcast threshold
    and shuffles otherwise.
    """
    totals = vector_sum_by_key(df, keys, col).select(*keys, F.col("total").alias(total_col))
    if not keys:
        # A single total: fetch the one vector and attach it as a literal.
        row = totals.first()
        values = [] if row is None or row[total_col] is None else list(row[total_col])
        if len(values) > MAX_CENTER_VALUES:
            raise ValueError("the total is too long to attach to every row")
        literal = F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")
        return df.withColumn(total_col, literal)
    # Null-safe and outer, so that rows of a null group or of one without vectors stay.
    renamed = totals.select(*[F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)], total_col)
    same = [df[k].eqNullSafe(renamed[f"_of_{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, same, "left").select(*df.columns, total_col)


def map_vector_batches(
    df: DataFrame,
    col: str,
    fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Replace ``col`` by ``fn`` applied to batches of vectors, row by row.

    ``fn`` receives an ``n x d`` float64 matrix of vectors that share a length
    and must return a matrix with the same number of rows.  Batches are split
    by vector length, so the result never depends on how rows are batched as
    long as ``fn`` treats rows independently.  Null arrays stay null.
    """
    schema = df.schema
    index = schema.fieldNames().index(col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arr = batch.column(index)
            n = len(arr)
            lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
            nulls = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
            mapped_groups = []
            out_len = np.zeros(n, dtype=np.int64)
            for d in np.unique(lengths[~nulls]).astype(int):
                rows = np.nonzero(~nulls & (lengths == d))[0]
                flat = arr.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
                mapped = np.asarray(fn(flat.astype(np.float64).reshape(len(rows), d)), dtype=np.float64)
                if mapped.ndim != 2 or mapped.shape[0] != len(rows):
                    raise ValueError("the batch function must return one vector per input row")
                out_len[rows] = mapped.shape[1]
                mapped_groups.append((rows, mapped))
            offsets = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(out_len, out=offsets[1:])
            values = np.empty(int(offsets[-1]), dtype=np.float64)
            for rows, mapped in mapped_groups:
                at = offsets[rows][:, None] + np.arange(mapped.shape[1])[None, :]
                values[at] = mapped
            new_col = pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(values), mask=pa.array(nulls)
            )
            yield batch.set_column(index, batch.schema.field(index).name, new_col)

    return df.mapInArrow(run, schema)


def profile_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """One row: ``n_rows, min_dim, max_dim, n_invalid``.

    Lengths are over non-null arrays; an array is invalid when it is null or
    empty or holds a null, NaN or infinite element.
    """
    c = F.col(col)
    usable = c.isNotNull() & (F.size(c) > 0) & F.coalesce(all_finite(c), F.lit(False))
    size = F.when(c.isNotNull(), F.size(c))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(size).cast("int").alias("min_dim"),
        F.max(size).cast("int").alias("max_dim"),
        F.count_if(~usable).alias("n_invalid"),
    )


def mean_vector_by_key(df: DataFrame, keys: Sequence[str], col: str = "features") -> DataFrame:
    """Per group: ``keys, n_vectors, mean``; arrays of unequal length are an error."""
    sums = vector_sum_by_key(df, keys, col)
    return sums.select(
        *keys,
        "n_vectors",
        F.transform("total", lambda v: v / F.col("n_vectors")).alias("mean"),
    )
