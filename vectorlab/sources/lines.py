"""Read point and seed text lines into vectors and numbered centers.

Point lines arrive as rows of ``(dataset, file_path, line_no, line, landed_at)``;
a file that was loaded twice repeats its rows, so a line is identified by
``(file_path, line_no)`` and counted once.  Seed lines are small files whose
line order defines the cluster ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.functions.parsing import (
    STATUS_BLANK,
    STATUS_OK,
    parse_status,
    strip_ascii_whitespace,
    token_values,
)

LINE_KEY = ["file_path", "line_no"]

# Reloaded files whose names a query plan may hold; with more, all lines are de-duplicated alike.
MAX_RELOADED_FILES = 10_000


def with_parsed(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``status`` and ``features`` columns parsed from a text column.

    The stripped text and the token values are computed in their own
    projections, so each is evaluated once per row even though the status and
    the vector both read them.
    """
    keep = [F.col(c) for c in df.columns]
    stripped = df.select(*keep, strip_ascii_whitespace(F.col(col)).alias("_s"))
    valued = stripped.select(*keep, "_s", token_values(F.col("_s")).alias("_v"))
    status = parse_status(F.col(col), F.col("_s"), F.col("_v"))
    judged = valued.select(*keep, "_v", status.alias("_status"))
    features = F.when(F.col("_status") == F.lit(STATUS_OK), F.col("_v"))
    # The result leaves through a one-row generator: a later filter on the
    # status cannot be pushed below it, where it would parse the line again.
    one_row = F.array(F.struct(F.col("_status").alias("status"), features.alias("features")))
    return judged.select(*keep, F.inline(one_row))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)``: repeated loads of a file count once.

    Rows that share ``(file_path, line_no)`` are copies of one line, so any one
    of them stands for the line.  Only the lines of files with copies are shuffled;
    those of files that were loaded once stay where they are read.  Finding the
    files starts a job that reads the keys alone.  A table that is read by fewer tasks
    than there are cores is shuffled whole, which also spreads the work that follows.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.dropDuplicates(LINE_KEY)
    files = [r["file_path"] for r in reloaded_files(df).limit(MAX_RELOADED_FILES + 1).collect()]
    if not files:
        return df
    if len(files) > MAX_RELOADED_FILES:
        return df.dropDuplicates(LINE_KEY)
    again = F.coalesce(F.col("file_path").isin([f for f in files if f is not None]), F.lit(True))
    return df.where(~again).union(df.where(again).dropDuplicates(LINE_KEY))


def reloaded_files(df: DataFrame) -> DataFrame:
    """``file_path`` of every file that has a ``(file_path, line_no)`` more than once.

    Line numbers are marked in bitmaps, one for each stretch of a file; a stretch with more
    rows than marks has copies.  Partitions send their bitmaps instead of all keys.
    """
    marks = F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))
    stretches = df.groupBy("file_path", F.bitmap_bucket_number("line_no").alias("stretch")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.bitmap_count(marks).alias("n_lines")
    )
    return stretches.where(F.col("n_rows") > F.col("n_lines")).select("file_path").distinct()


def default_dataset(point_lines: DataFrame) -> str:
    """The dataset with the most point lines (ties: the smallest name)."""
    row = (
        point_lines.groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("dataset"))
        .select("dataset")
        .first()
    )
    if row is None:
        raise ValueError("point lines are empty, so there is no default dataset")
    return row["dataset"]


def read_vectors(
    point_lines: DataFrame,
    dataset: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Dense vectors of one dataset's valid point lines.

    Returns ``file_path, line_no, features`` with one row per distinct line
    whose status is ``ok``.  Blank, null and invalid lines give no row, and
    lengths are not checked.  ``partitions`` spreads the result over that many
    partitions without changing any row.
    """
    lines = point_lines
    if dataset is not None:
        lines = lines.filter(F.col("dataset") == F.lit(dataset))
    return _valid_vectors(distinct_lines(lines.select(*LINE_KEY, "line")), partitions)


def _valid_vectors(lines: DataFrame, partitions: int | None) -> DataFrame:
    parsed = with_parsed(lines)
    out = parsed.filter(F.col("status") == F.lit(STATUS_OK)).select(*LINE_KEY, "features")
    if partitions is not None:
        if partitions < 1:
            raise ValueError("partitions must be positive")
        out = out.repartition(partitions)
    return out


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_path, line_no, line`` with 0-based line numbers.

    Spark splits large files into blocks that different tasks read.  The line
    number of a row is its position inside its block plus the number of lines
    in the earlier blocks of the same file, which a small per-block count and
    a running sum over each file's blocks provide without moving the lines.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n")
    )
    by_file = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    return raw.join(blocks, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_row") - F.col("_first_row") + F.col("_before")).cast("bigint").alias("line_no"),
        "line",
    )


PARSE_ERROR_MODES = ("keep", "drop", "fail")


def parse_vectors(df: DataFrame, col: str = "line", on_error: str = "keep") -> DataFrame:
    """Parse a text column into ``status`` and ``features`` for every row.

    ``on_error`` decides what happens to rows that are not ``ok``: ``keep``
    leaves them with their status and a null vector, ``drop`` removes them
    (blank lines included), and ``fail`` makes the query fail on a null or
    invalid line while still skipping blank ones.
    """
    if on_error not in PARSE_ERROR_MODES:
        raise ValueError(f"on_error must be one of {PARSE_ERROR_MODES}")
    parsed = with_parsed(df, col)
    if on_error == "drop":
        return parsed.filter(F.col("status") == F.lit(STATUS_OK))
    if on_error == "fail":
        bad = ~F.col("status").isin(STATUS_OK, STATUS_BLANK)
        checked = F.when(
            bad,
            F.raise_error(F.concat(F.lit("line cannot be parsed: status "), F.col("status"))),
        ).otherwise(F.col("status"))
        return parsed.withColumn("status", checked).filter(F.col("status") == F.lit(STATUS_OK))
    return parsed


def read_vector_file(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read point text files into ``file_path, line_no, features`` (valid lines only)."""
    return _valid_vectors(read_text_lines(spark, path), partitions)


def read_center_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one seed text file into ``cluster_id, center`` in line order.

    Blank lines are skipped; an invalid line or unequal lengths fail the query.
    """
    lines = read_text_lines(spark, path).withColumn("dataset", F.lit(path))
    return read_centers(lines, path)


def _seed_rows(seed_lines: DataFrame) -> DataFrame:
    """Non-blank seed lines numbered in line order within each dataset."""
    kept = seed_lines.filter(
        F.col("line").isNull() | (strip_ascii_whitespace("line") != F.lit(""))
    )
    position = [c for c in ("file_path", "line_no") if c in kept.columns]
    order = Window.partitionBy("dataset").orderBy(*position)
    numbered = kept.withColumn("cluster_id", (F.row_number().over(order) - 1).cast("int"))
    return with_parsed(numbered.select("dataset", "cluster_id", "line"))


def ingest_seed_lines(seed_lines: DataFrame) -> DataFrame:
    """Every dataset's seed lines as numbered centers with validity flags.

    Returns ``dataset, cluster_id, center, valid, dataset_ok``: ``center`` is
    null for an invalid line, and ``dataset_ok`` says whether every seed line of
    the dataset is valid and all have one length.
    """
    parsed = _seed_rows(seed_lines)
    valid = F.col("status") == F.lit(STATUS_OK)
    per_ds = Window.partitionBy("dataset")
    n_len = F.size(F.col("features"))
    dataset_ok = F.min(valid.cast("int")).over(per_ds).cast("boolean") & (
        F.min(n_len).over(per_ds) == F.max(n_len).over(per_ds)
    )
    return parsed.select(
        "dataset",
        "cluster_id",
        F.col("features").alias("center"),
        valid.alias("valid"),
        F.coalesce(dataset_ok, F.lit(False)).alias("dataset_ok"),
    )


def read_centers(seed_lines: DataFrame, dataset: str) -> DataFrame:
    """One dataset's seed lines as ``cluster_id, center`` in file order.

    Blank lines are skipped and the rest are numbered from 0.  An invalid seed
    line or seeds of unequal lengths make the query fail; duplicate seeds stay
    separate clusters.
    """
    seeds = ingest_seed_lines(seed_lines.filter(F.col("dataset") == F.lit(dataset)))
    message = F.concat(
        F.lit("seed file of dataset "),
        F.col("dataset"),
        F.lit(" holds an invalid line or seeds of unequal length"),
    )
    # A filter is evaluated for every row, whichever columns or counts are asked for.
    checked = F.when(F.col("dataset_ok"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return seeds.filter(checked).select("cluster_id", "center")
