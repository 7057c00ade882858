"""Ingest and checks of point and seed text lines.

Point lines are parsed by ``vectorlab.sources.lines.with_parsed``.  A line
is identified by ``(file_path, line_no)``; rows repeated by a file that was
loaded twice count once.  Lines that cannot be parsed go to a quarantine table
with their reason instead of silently disappearing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.functions.parsing import STATUS_BLANK, STATUS_INVALID, STATUS_NULL, STATUS_OK
from vectorlab.functions.vectors import project
from vectorlab.operators.clustering import coordinate_sums
from vectorlab.plans.common import read_table, resolve_dataset
from vectorlab.session import new_work_dir
from vectorlab.sources import lines as src
from vectorlab.sources.sinks import read_text_file, write_centers as export_centers, write_table


def parse_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point line with its parse status and vector, repeated rows kept."""
    pl = read_table(spark, tables_dir, "point_lines").select("file_path", "line_no", "line")
    return src.with_parsed(pl).select("file_path", "line_no", "status", "features")


def read_vectors(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One dataset's valid, distinct point lines as ``file_path, line_no, features``."""
    name = resolve_dataset(spark, tables_dir, dataset)
    return src.read_vectors(read_table(spark, tables_dir, "point_lines"), name, partitions)


def read_centers(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """One dataset's seed lines in file order as ``cluster_id, center``."""
    name = resolve_dataset(spark, tables_dir, dataset)
    return src.read_centers(read_table(spark, tables_dir, "seed_lines"), name)


def write_centers(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    dims: Sequence[int] | None = None,
    epsilon: float | None = None,
    path: str | None = None,
) -> DataFrame:
    """Export a dataset's seeds as a centers file and return its lines read back.

    Returns ``line_no, value`` in cluster order.  Without ``path`` the file goes
    to a new folder under the shared checkpoint root.
    """
    centers = read_centers(spark, tables_dir, dataset)
    target = path or f"{new_work_dir(spark, 'centers')}/centers.txt"
    written = export_centers(centers, target, dims, epsilon)
    return read_text_file(spark, written)


def project_dims(
    spark: SparkSession,
    tables_dir: str,
    dataset: str | None = None,
    dims: Sequence[int] = (0, 1),
) -> DataFrame:
    """A dataset's points narrowed to the chosen coordinates, in the given order."""
    if any(i < 0 for i in dims):
        raise ValueError("coordinate indices must be non-negative")
    vectors = read_vectors(spark, tables_dir, dataset)
    return vectors.select("file_path", "line_no", project("features", list(dims)).alias("features"))


def distinct_parsed(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    pl = read_table(spark, tables_dir, "point_lines")
    if dataset is not None:
        # Filtered before copies are removed, so that other datasets are neither read nor shuffled.
        pl = pl.filter(F.col("dataset") == F.lit(dataset))
    lines = src.distinct_lines(pl.select("dataset", "file_path", "line_no", "line", "landed_at"))
    return src.with_parsed(lines)


def _quarantine_rows(parsed: DataFrame) -> DataFrame:
    bad = parsed.filter(F.col("status").isin(STATUS_NULL, STATUS_INVALID))
    return bad.select(
        "dataset",
        "file_path",
        "line_no",
        "line",
        F.when(F.col("status") == F.lit(STATUS_NULL), F.lit("null"))
        .otherwise(F.lit("bad_token"))
        .alias("reason"),
    )


def point_lines_quarantine(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write every distinct point line that cannot be parsed, with its reason, and return it."""
    path = output_path or new_work_dir(spark, "quarantine")
    write_table(_quarantine_rows(distinct_parsed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def point_lines_ingest(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse all point lines into a typed table and quarantine the rest.

    Writes the valid lines as ``dataset, file_path, line_no, landed_at,
    features, dim`` and the null or invalid lines to the quarantine table, in
    one pass over a persisted parse.  Returns the points table read back.
    """
    root = new_work_dir(spark, "ingest")
    points_path = output_path or f"{root}/points"
    bad_path = quarantine_path or f"{root}/quarantine"
    parsed = distinct_parsed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parsed.filter(F.col("status") == F.lit(STATUS_OK)).select(
            "dataset",
            "file_path",
            "line_no",
            "landed_at",
            "features",
            F.size("features").alias("dim"),
        )
        write_table(good, points_path)
        write_table(_quarantine_rows(parsed), bad_path)
    finally:
        parsed.unpersist()
    return spark.read.parquet(points_path)


def file_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: parse-status counts, and whether it was loaded twice or landed late.

    One pass: rows are first counted per line (copies of a line are equal
    rows), each distinct line is parsed once, and the per-line counts roll up
    to the file, so the raw rows and the distinct lines need no join.
    """
    pl = read_table(spark, tables_dir, "point_lines").select(
        "dataset", "file_path", "line_no", "line", "landed_at"
    )
    per_line = pl.groupBy("dataset", "file_path", "line_no", "line", "landed_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    parsed = src.with_parsed(per_line)
    status = F.col("status")
    per_file = parsed.groupBy("file_path").agg(
        F.min("dataset").alias("dataset"),
        F.min("landed_at").alias("landed_at"),
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(status == F.lit(STATUS_OK)).alias("n_ok"),
        F.count_if(status == F.lit(STATUS_BLANK)).alias("n_blank"),
        F.count_if(status.isin(STATUS_INVALID, STATUS_NULL)).alias("n_invalid"),
    )
    path_date = F.to_date(F.regexp_extract("file_path", r"dt=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    landed_utc_date = F.date_from_unix_date(
        F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int")
    )
    has_date = F.col("file_path").rlike(r"dt=\d{4}-\d{2}-\d{2}")
    return per_file.select(
        "file_path",
        "dataset",
        "landed_at",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "n_lines",
        "n_ok",
        "n_blank",
        "n_invalid",
        (F.col("n_rows") > F.col("n_lines")).alias("reloaded"),
        F.when(has_date, landed_utc_date > path_date).otherwise(F.lit(False)).alias("late"),
    )


def profile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: parse-status counts and actual lengths against the declared dimension.

    The lines are parsed once and counted per dataset, status and length; the profile is made of
    these few counts. Lines without a dataset name count for no dataset.
    """
    parsed = src.with_parsed(
        src.distinct_lines(
            read_table(spark, tables_dir, "point_lines").select("dataset", "file_path", "line_no", "line")
        )
    )
    status, dim, n = F.col("status"), F.col("dim"), F.col("n")
    length = F.when((status == F.lit(STATUS_OK)) & F.col("dataset").isNotNull(), F.size("features"))
    counts = parsed.groupBy("dataset", "status", length.alias("dim")).agg(F.count("dataset").alias("n"))
    configs = read_table(spark, tables_dir, "vector_datasets").select("dataset", "declared_dim")
    # Every configured dataset adds a count of zero, so that those without lines are listed too.
    configured = configs.select("dataset", F.lit(STATUS_OK), F.lit(None).cast("int"), F.lit(0).cast("bigint"))
    lines_with = lambda *which: F.sum(F.when(status.isin(*which), n).otherwise(F.lit(0)))
    profiles = counts.union(configured).groupBy("dataset").agg(
        F.sum("n").alias("n_lines"),
        lines_with(STATUS_OK).alias("n_ok"),
        lines_with(STATUS_BLANK).alias("n_blank"),
        lines_with(STATUS_INVALID, STATUS_NULL).alias("n_invalid"),
        F.min("dim").alias("min_dim"),
        F.max("dim").alias("max_dim"),
        # The most frequent length, ties to the smaller.
        F.max_by("dim", F.when(dim.isNotNull(), F.struct(n, -dim))).alias("mode_dim"),
    )
    declared = F.col("declared_dim")
    return profiles.join(configs, "dataset", "left").select(
        "dataset",
        "n_lines",
        "n_ok",
        "n_blank",
        "n_invalid",
        "min_dim",
        "max_dim",
        "mode_dim",
        declared.cast("int").alias("declared_dim"),
        F.when(
            declared.isNotNull() & F.col("mode_dim").isNotNull(),
            (declared == F.col("min_dim")) & (declared == F.col("max_dim")),
        ).alias("matches_declared"),
    )


def seed_lines_ingest(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write every dataset's numbered seeds with validity flags and return the table."""
    seeds = src.ingest_seed_lines(read_table(spark, tables_dir, "seed_lines"))
    path = output_path or new_work_dir(spark, "seeds")
    write_table(seeds, path)
    return spark.read.parquet(path)


def seed_summary(seed_lines: DataFrame) -> DataFrame:
    """Per dataset with seed lines: ``n_seeds`` and ``seed_dim`` (null unless all valid and equal)."""
    seeds = src.ingest_seed_lines(seed_lines)
    return seeds.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.when(F.bool_and("dataset_ok"), F.max(F.size("center"))).cast("int").alias("seed_dim"),
    )


def validate_run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per configured dataset: seeds, point lengths and parameters."""
    configs = read_table(spark, tables_dir, "vector_datasets")
    seeds = seed_summary(read_table(spark, tables_dir, "seed_lines"))
    points = src.with_parsed(
        src.distinct_lines(
            read_table(spark, tables_dir, "point_lines").select("dataset", "file_path", "line_no", "line")
        )
    ).filter(F.col("status") == F.lit(STATUS_OK))
    # Points are counted per (dataset, length) first, so the join with the
    # per-dataset seed length only sees a few rows per dataset.
    lengths = points.groupBy("dataset", F.size("features").alias("dim")).agg(
        F.count(F.lit(1)).alias("n")
    )
    with_seeds = configs.select("dataset", "declared_dim", "k", "max_iter", "epsilon").join(
        seeds, "dataset", "left"
    )
    per_ds = (
        with_seeds.join(lengths, "dataset", "left")
        .groupBy("dataset", "declared_dim", "k", "max_iter", "epsilon", "n_seeds", "seed_dim")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"),
            F.sum(F.when(F.col("dim") != F.col("seed_dim"), F.col("n")).otherwise(F.lit(0))).alias("_wrong"),
        )
    )
    n_seeds = F.coalesce(F.col("n_seeds"), F.lit(0))
    bad_params = (
        F.col("max_iter").isNull()
        | (F.col("max_iter") < 0)
        | F.col("epsilon").isNull()
        | F.isnan("epsilon")
        | (F.col("epsilon") < 0)
    )
    status = (
        F.when(n_seeds == 0, F.lit("no_seeds"))
        .when(F.col("seed_dim").isNull(), F.lit("bad_seeds"))
        .when(F.col("k").isNull() | (F.col("k") != n_seeds), F.lit("k_mismatch"))
        .when(bad_params, F.lit("bad_params"))
        .otherwise(F.lit("ok"))
    )
    return per_ds.select(
        "dataset",
        n_seeds.cast("bigint").alias("n_seeds"),
        "seed_dim",
        F.col("n_points").cast("bigint").alias("n_points"),
        F.when(F.col("seed_dim").isNotNull(), F.coalesce("_wrong", F.lit(0)))
        .cast("bigint")
        .alias("n_wrong_dim"),
        (F.col("declared_dim") == F.col("seed_dim")).alias("declared_dim_ok"),
        status.alias("status"),
    )


def dataset_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (dataset, vector length): point count, element-wise sum and mean of valid points."""
    parsed = distinct_parsed(spark, tables_dir).filter(F.col("status") == F.lit(STATUS_OK))
    points = parsed.select("dataset", F.size("features").alias("dim"), "features")
    counts = points.groupBy("dataset", "dim").agg(F.count(F.lit(1)).alias("n_points"))
    sums = coordinate_sums(points, ["dataset", "dim"], "features")
    totals = sums.groupBy("dataset", "dim").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("_parts")
    )
    return counts.join(totals, ["dataset", "dim"]).select(
        "dataset",
        F.col("dim").cast("int").alias("dim"),
        "n_points",
        F.transform("_parts", lambda p: p["total"]).alias("total"),
        F.transform("_parts", lambda p: p["total"] / F.col("n_points")).alias("mean"),
    )
