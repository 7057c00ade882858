"""Writers: center text files and result tables.

A centers file is one text file (not a folder of parts): one line per center
in cluster order, coordinates printed in the JVM's shortest double form and
joined by a tab.  It is written into a fresh folder next to the target and
then renamed into place, so readers never see half a file, and writing fails
when the target already exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.functions.formatting import jvm_double_string, tab_joined_doubles
from vectorlab.functions.vectors import project
from vectorlab.session import list_dir, path_exists, remove_own, rename, replace_file


def epsilon_path(path: str, epsilon: float | None) -> str:
    """Put ``_<epsilon>`` before every ``.txt`` of ``path`` when epsilon is given.

    Epsilon is printed in the JVM double form, so ``out.txt`` with ``1e-4``
    becomes ``out_1.0E-4.txt``; a path without ``.txt`` is unchanged.
    """
    if epsilon is None:
        return path
    return path.replace(".txt", f"_{jvm_double_string(float(epsilon))}.txt")


def center_lines(centers: DataFrame, dims: Sequence[int] | None = None) -> DataFrame:
    """``cluster_id, value``: each center as one tab-separated text line.

    ``dims`` picks 0-based coordinates in that order (default: all); a
    coordinate beyond a center's length is an error.
    """
    vec = F.col("center") if dims is None else project("center", list(dims))
    return centers.select("cluster_id", tab_joined_doubles(vec).alias("value"))


def write_text_file(lines: DataFrame, path: str, order_by: str) -> str:
    """Write ``value`` lines sorted by ``order_by`` as one text file at ``path``.

    The lines are meant to be small (one per center).  Fails if ``path`` exists.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging = f"{path}.__writing-{uuid.uuid4().hex}"
    (
        lines.repartition(1)
        .sortWithinPartitions(order_by)
        .select("value")
        .write.mode("errorifexists")
        .text(staging)
    )
    try:
        parts = [n for n in list_dir(spark, staging) if n.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        if not rename(spark, f"{staging}/{parts[0]}", path):
            raise FileExistsError(f"{path} already exists")
    finally:
        remove_own(spark, staging)
    return path


def write_centers(
    centers: DataFrame,
    path: str,
    dims: Sequence[int] | None = None,
    epsilon: float | None = None,
) -> str:
    """Export ``cluster_id, center`` rows as one text file; returns the path written.

    With ``epsilon`` the path gets ``_<epsilon>`` before every ``.txt``.
    """
    if dims is not None and any(i < 0 for i in dims):
        raise ValueError("coordinate indices must be non-negative")
    target = epsilon_path(path, epsilon)
    return write_text_file(center_lines(centers, dims), target, "cluster_id")


def write_center_files(
    spark,
    exports: Sequence[tuple[Sequence[Sequence[float]], str]],
    dims: Sequence[int] | None = None,
) -> list[str]:
    """Write several centers files in one Spark job; returns the paths written.

    ``exports`` holds ``(centers, path)`` pairs, centers in cluster order.  Each file
    is staged and then moved to its path whole, in place of an earlier one.
    """
    pending = [(i, c, p) for i, (c, p) in enumerate(exports)]
    if not pending:
        return []
    rows = [
        (i, j, [float(v) for v in center])
        for i, centers, _ in pending
        for j, center in enumerate(centers)
    ]
    frame = spark.createDataFrame(rows, "file int, cluster_id int, center array<double>")
    staging = f"{pending[0][2]}.__writing-{uuid.uuid4().hex}"
    vec = F.col("center") if dims is None else project("center", list(dims))
    (
        frame.select("file", "cluster_id", tab_joined_doubles(vec).alias("value"))
        .repartition("file")
        .sortWithinPartitions("file", "cluster_id")
        .select("file", "value")
        .write.partitionBy("file")
        .text(staging)
    )
    written = []
    try:
        for i, _, target in pending:
            folder = f"{staging}/file={i}"
            parts = [n for n in list_dir(spark, folder) if n.startswith("part-")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
            replace_file(spark, f"{folder}/{parts[0]}", target)
            written.append(target)
    finally:
        remove_own(spark, staging)
    return written


def read_text_file(spark, path: str) -> DataFrame:
    """``line_no, value`` of a text file, numbered from 0 in file order."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "value"))
    # A final newline leaves one empty piece after it, which is not a line.
    return lines.filter(F.col("value") != F.lit("")).select(
        F.col("line_no").cast("int").alias("line_no"), "value"
    )


def write_table(df: DataFrame, path: str) -> str:
    """Write a result table as Parquet, failing if the target exists."""
    df.write.mode("errorifexists").parquet(path)
    return path
