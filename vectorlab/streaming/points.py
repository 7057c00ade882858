"""Streaming jobs over arriving point lines.

The input is a streaming DataFrame of point lines
(``dataset, file_path, line_no, line, landed_at``), for example
``spark.readStream.schema(POINT_LINE_SCHEMA).parquet(landing_folder)`` over a
folder where each landed file is a new Parquet file.  Files may land late or
twice; a line is identified by ``(file_path, line_no)`` and is written once
across batches and restarts.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.functions.parsing import STATUS_INVALID, STATUS_NULL, STATUS_OK
from vectorlab.functions.vectors import nearest_center
from vectorlab.operators.clustering import coordinate_sums
from vectorlab.operators.kernels import cluster_statistics
from vectorlab.sources.lines import with_parsed
from vectorlab.streaming.common import (
    LINE_KEY,
    OncePerKeySink,
    SnapshotTable,
    file_date,
    file_dates,
    run_to_completion,
)

POINT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

POINT_COLUMNS = ["dataset", "file_path", "line_no", "landed_at", "features", "dim"]
QUARANTINE_COLUMNS = ["dataset", "file_path", "line_no", "line", "reason"]
ASSIGN_COLUMNS = ["file_path", "line_no", "cluster_id", "sq_dist"]


def _parse_batch(batch: DataFrame) -> DataFrame:
    one_each = batch.dropDuplicates(LINE_KEY)
    return with_parsed(one_each)


def _reason(expected_dim: int | None = None):
    status = F.col("status")
    reason = F.when(status == F.lit(STATUS_NULL), F.lit("null")).when(
        status == F.lit(STATUS_INVALID), F.lit("bad_token")
    )
    if expected_dim is not None:
        reason = reason.when(
            (status == F.lit(STATUS_OK)) & (F.size("features") != F.lit(expected_dim)),
            F.lit("wrong_length"),
        )
    return reason


def incremental_point_ingest(
    stream: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> DataFrame:
    """Append each micro-batch's valid lines to the points table and bad lines to quarantine.

    Returns the points table (``dataset, file_path, line_no, landed_at,
    features, dim``) after the available input is processed.
    """
    spark = stream.sparkSession
    points = OncePerKeySink(spark, output_path, POINT_COLUMNS)
    quarantine = OncePerKeySink(spark, quarantine_path, QUARANTINE_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only lines that may go to quarantine keep their text.
        text = F.when(F.col("status") != F.lit(STATUS_OK), F.col("line"))
        parsed = _parse_batch(batch).withColumns({"line": text, "file_date": file_date()})
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Found once for both tables; nothing was written before the first batch.
            dates = file_dates(parsed) if batch_id else []
            good = parsed.filter(F.col("status") == F.lit(STATUS_OK)).withColumn(
                "dim", F.size("features")
            )
            points.write(points.fresh(good, batch_id, dates), batch_id)
            bad = parsed.withColumn("reason", _reason()).filter(F.col("reason").isNotNull())
            quarantine.write(quarantine.fresh(bad, batch_id, dates), batch_id)
        finally:
            parsed.unpersist()

    run_to_completion(stream, process, checkpoint)
    return _or_empty(spark, points.read(), POINT_COLUMNS, _POINT_TYPES)


def streaming_assign(
    stream: DataFrame,
    centers: np.ndarray,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> DataFrame:
    """Assign arriving points to fixed centers, each line once; bad lines go to quarantine.

    Returns ``file_path, line_no, cluster_id, sq_dist`` over everything processed.
    """
    spark = stream.sparkSession
    dim = int(centers.shape[1])
    best = nearest_center(F.col("features"), centers.tolist())
    out = OncePerKeySink(spark, output_path, ASSIGN_COLUMNS)
    quarantine = OncePerKeySink(spark, quarantine_path, QUARANTINE_COLUMNS)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = parsed.filter(
                (F.col("status") == F.lit(STATUS_OK)) & (F.size("features") == F.lit(dim))
            )
            assigned = out.fresh(good, batch_id).select(
                *LINE_KEY,
                "file_date",
                best["cluster_id"].alias("cluster_id"),
                best["sq_dist"].alias("sq_dist"),
            )
            out.write(assigned, batch_id)
            bad = parsed.withColumn("reason", _reason(dim)).filter(F.col("reason").isNotNull())
            quarantine.write(quarantine.fresh(bad, batch_id), batch_id)
        finally:
            parsed.unpersist()

    run_to_completion(stream, process, checkpoint)
    return _or_empty(spark, out.read(), ASSIGN_COLUMNS, _ASSIGN_TYPES)


CLUSTER_STATE_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("n_points", T.LongType(), False),
        T.StructField("total", T.ArrayType(T.DoubleType()), False),
        T.StructField("center", T.ArrayType(T.DoubleType()), False),
        T.StructField("updates", T.LongType(), False),
    ]
)


def _initial_state(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    d = centers.shape[1]
    rows = [(j, 0, [0.0] * d, [float(v) for v in c], 0) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, CLUSTER_STATE_SCHEMA)


def _cluster_stream(
    stream: DataFrame,
    seeds: np.ndarray,
    state_path: str,
    seen_path: str,
    checkpoint: str,
    move_centers: bool,
) -> DataFrame:
    """Shared loop of the per-cluster streaming jobs; returns the final state."""
    spark = stream.sparkSession
    dim = int(seeds.shape[1])
    state = SnapshotTable(spark, state_path)
    seen = OncePerKeySink(spark, seen_path, LINE_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = state.before(batch_id)
        if prev is None:
            prev = _initial_state(spark, seeds)
        prev = prev.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = prev.orderBy("cluster_id").collect()
            current = np.asarray([r["center"] for r in rows], dtype=np.float64)
            parsed = _parse_batch(batch).filter(
                (F.col("status") == F.lit(STATUS_OK)) & (F.size("features") == F.lit(dim))
            )
            new = seen.fresh(parsed, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
            best = nearest_center(F.col("features"), current.tolist())
            assigned = new.select(best["cluster_id"].alias("cluster_id"), "features")
            counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
            sums = coordinate_sums(assigned, ["cluster_id"], "features").groupBy("cluster_id").agg(
                F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("_parts")
            )
            delta = counts.join(sums, "cluster_id").select(
                "cluster_id", "n", F.transform("_parts", lambda p: p["total"]).alias("s")
            )
            merged = prev.join(delta, "cluster_id", "left")
            n_new = F.coalesce(F.col("n"), F.lit(0))
            total = F.when(
                F.col("s").isNull(), F.col("total")
            ).otherwise(F.zip_with("total", "s", lambda a, b: a + b))
            n_all = F.col("n_points") + n_new
            if move_centers:
                center = F.when(n_all > 0, F.transform(total, lambda v: v / n_all)).otherwise(
                    F.col("center")
                )
            else:
                center = F.col("center")
            next_state = merged.select(
                "cluster_id",
                n_all.cast("bigint").alias("n_points"),
                total.alias("total"),
                center.alias("center"),
                (F.col("updates") + F.when(n_new > 0, 1).otherwise(0)).cast("bigint").alias("updates"),
            )
            state.write(next_state, batch_id)
            seen.write(new.select(*LINE_KEY, "file_date"), batch_id)
            new.unpersist()
        finally:
            prev.unpersist()

    run_to_completion(stream, process, checkpoint)
    final = state.latest()
    return final if final is not None else _initial_state(spark, seeds)


def streaming_cluster_counts(
    stream: DataFrame,
    centers: np.ndarray,
    state_path: str,
    seen_path: str,
    checkpoint: str,
) -> DataFrame:
    """Per-cluster counts and coordinate sums against fixed centers over the stream.

    Returns ``cluster_id, n_points, total, mean`` for every center; ``total``
    is all zeros and ``mean`` null for a cluster without points.
    """
    final = _cluster_stream(stream, centers, state_path, seen_path, checkpoint, move_centers=False)
    return final.select(
        "cluster_id",
        "n_points",
        "total",
        F.when(
            F.col("n_points") > 0, F.transform("total", lambda v: v / F.col("n_points"))
        ).alias("mean"),
    )


def streaming_kmeans(
    stream: DataFrame,
    seeds: np.ndarray,
    state_path: str,
    seen_path: str,
    checkpoint: str,
) -> DataFrame:
    """Move cluster centers as points arrive, starting from the seeds.

    Each micro-batch assigns its new points to the current centers and every
    center becomes the mean of all points assigned to it so far (a cluster
    without points keeps its seed).  Returns ``cluster_id, center, n_points,
    updates`` where ``updates`` counts the batches that moved the center.
    """
    final = _cluster_stream(stream, seeds, state_path, seen_path, checkpoint, move_centers=True)
    return final.select("cluster_id", "center", "n_points", "updates")


_DECAY_STATE = "cluster_id int, center array<double>, weight double, day int, n long, total array<double>"


def _close_day(center: np.ndarray, weight: np.ndarray, n: np.ndarray, total: np.ndarray, keep: float):
    """Centers and weights after a day's points, older ones counting ``keep`` times as much."""
    new = keep * weight + n
    moved = (keep * weight[:, None] * center + total) / np.where(new > 0, new, 1)[:, None]
    return np.where(n[:, None] > 0, moved, center), new


def streaming_kmeans_decay(
    stream: DataFrame, seeds: np.ndarray, state_path: str, seen_path: str, checkpoint: str, keep: float = 0.5
) -> DataFrame:
    """Move centers day by day as points land, with each day's end fading what came before.

    All points that land on one UTC date go to the nearest center as it stood before that date,
    ties to the lowest id. A center with weight ``w`` that gets ``m`` points then moves to the
    mean of those and itself, itself counting ``keep * w`` times; without points it stays, and
    its weight fades all the same. Points arrive in order of landing; one that comes after its
    date counts for the date that is open. The state holds the open date's sums apart, so a
    date may be spread over batches and restarts. Returns ``cluster_id, center, weight`` with
    the open date applied.
    """
    if not 0 <= keep <= 1:
        raise ValueError("keep must lie between 0 and 1")
    spark, dim = stream.sparkSession, int(seeds.shape[1])
    state, seen = SnapshotTable(spark, state_path), OncePerKeySink(spark, seen_path, LINE_KEY)

    def read(snapshot: DataFrame | None):
        if snapshot is None:
            k = len(seeds)
            return seeds, np.zeros(k), None, np.zeros(k, dtype=np.int64), np.zeros(seeds.shape)
        rows = snapshot.orderBy("cluster_id").collect()
        column = lambda name: np.array([r[name] for r in rows])
        return column("center"), column("weight"), rows[0].day, column("n"), column("total")

    def process(batch: DataFrame, batch_id: int) -> None:
        center, weight, day, n, total = read(state.before(batch_id))
        parsed = _parse_batch(batch).where((F.col("status") == STATUS_OK) & (F.size("features") == dim))
        landed = F.floor(F.unix_micros("landed_at") / (86_400 * 1_000_000)).cast("int").alias("day")
        new = seen.fresh(parsed, batch_id).select(*LINE_KEY, "file_date", "features", landed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for (date,) in new.select("day").distinct().orderBy("day").collect():
                if day is not None and date > day:
                    center, weight = _close_day(center, weight, n, total, keep)
                    n, total = np.zeros_like(n), np.zeros_like(total)
                day = date if day is None else max(day, date)
                found = cluster_statistics(new.where(F.col("day") == date), {"": center})[""]
                n, total = n + found.counts, total + found.sums
            rows = [
                (j, center[j].tolist(), float(weight[j]), day, int(n[j]), total[j].tolist()) for j in range(len(center))
            ]
            state.write(spark.createDataFrame(rows, _DECAY_STATE), batch_id)
            seen.write(new.select(*LINE_KEY, "file_date"), batch_id)
        finally:
            new.unpersist()

    run_to_completion(stream, process, checkpoint)
    center, weight, day, n, total = read(state.latest())
    if day is not None:
        center, weight = _close_day(center, weight, n, total, keep)
    rows = [(j, c.tolist(), float(w)) for j, (c, w) in enumerate(zip(center, weight))]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, weight double")


_POINT_TYPES = "dataset string, file_path string, line_no bigint, landed_at timestamp, features array<double>, dim int"
_ASSIGN_TYPES = "file_path string, line_no bigint, cluster_id int, sq_dist double"


def _or_empty(spark: SparkSession, df: DataFrame | None, columns, ddl: str) -> DataFrame:
    if df is not None:
        return df.select(*columns)
    return spark.createDataFrame([], ddl)
