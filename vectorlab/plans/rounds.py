"""Round all-reduce jobs and checks over ``round_vectors``.

Workers of an iterative job send one partial vector per round; a round's
total is the element-wise sum of its contributions.  A contribution is valid
when its array is non-null, has its run's expected length (the most frequent
non-empty length of the run, ties to the larger), and holds only finite,
non-null values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.functions.parsing import all_finite
from vectorlab.operators import aggregates as agg
from vectorlab.plans.common import read_table
from vectorlab.session import new_work_dir
from vectorlab.sources.sinks import write_table

ROUND_KEY = ["run_name", "round"]
LATE_AFTER_MS = 600_000


def expected_lengths(rounds: DataFrame) -> DataFrame:
    """``run_name, expected_len``: the most frequent non-empty length of each run."""
    sizes = (
        rounds.filter(F.col("features").isNotNull() & (F.size("features") > 0))
        .groupBy("run_name", F.size("features").alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = Window.partitionBy("run_name").orderBy(F.desc("n"), F.desc("len"))
    return (
        sizes.withColumn("_r", F.row_number().over(top))
        .filter(F.col("_r") == 1)
        .select("run_name", F.col("len").alias("expected_len"))
    )


def invalid_reason(features: str = "features", expected: str = "expected_len"):
    """The first reason a contribution cannot be summed, or null when it is valid."""
    f = F.col(features)
    has_null = F.exists(f, lambda v: v.isNull())
    return (
        F.when(f.isNull(), F.lit("null_vector"))
        .when(F.size(f) == 0, F.lit("empty"))
        .when(F.col(expected).isNull() | (F.size(f) != F.col(expected)), F.lit("ragged"))
        .when(has_null, F.lit("null_element"))
        .when(~all_finite(f), F.lit("non_finite"))
    )


def with_validity(rounds: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid contribution) to every round vector row."""
    lengths = expected_lengths(rounds)
    return rounds.join(lengths, "run_name", "left").withColumn("reason", invalid_reason())


def valid_contributions(rounds: DataFrame) -> DataFrame:
    return with_validity(rounds).filter(F.col("reason").isNull()).drop("reason", "expected_len")


def busiest_run(rounds: DataFrame) -> str:
    """The run with the most rows (ties: the smallest name)."""
    row = (
        rounds.groupBy("run_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("run_name"))
        .first()
    )
    if row is None:
        raise ValueError("round_vectors is empty")
    return row["run_name"]


def _rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "round_vectors")


def invalid_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round vector row that is not a valid contribution, with its reason."""
    return (
        with_validity(_rounds(spark, tables_dir))
        .filter(F.col("reason").isNotNull())
        .select("run_name", "round", "part", "sent_at", "reason")
    )


def _busiest_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    rounds = _rounds(spark, tables_dir)
    run = busiest_run(rounds)
    return valid_contributions(rounds.filter(F.col("run_name") == F.lit(run)))


def vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum of the busiest run's valid contributions: ``total, n_vectors``."""
    return agg.vector_sum(_busiest_valid(spark, tables_dir))


def vector_sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, round): the element-wise sum of its valid contributions."""
    valid = valid_contributions(_rounds(spark, tables_dir))
    return agg.vector_sum_by_key(valid, ROUND_KEY)


def vector_sum_truncate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the busiest run's finite arrays over the positions present in all of them."""
    rounds = _rounds(spark, tables_dir)
    run = busiest_run(rounds)
    f = F.col("features")
    rows = rounds.filter(
        (F.col("run_name") == F.lit(run)) & f.isNotNull() & F.coalesce(all_finite(f), F.lit(False))
    )
    return agg.vector_sum(rows, ragged="truncate")


def vector_mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the element-wise mean of its valid contributions."""
    valid = valid_contributions(_rounds(spark, tables_dir))
    return agg.mean_vector_by_key(valid, ["run_name"])


def with_vector_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid contribution of the busiest run with its round's total."""
    valid = _busiest_valid(spark, tables_dir)
    return agg.with_vector_total(valid, ["round"]).select("round", "part", "sent_at", "total")


def double_vectors(batch: np.ndarray) -> np.ndarray:
    """Multiply every element by two."""
    return batch * 2.0


def identity(batch: np.ndarray) -> np.ndarray:
    return batch


def map_vector_batches(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[np.ndarray], np.ndarray] = double_vectors,
) -> DataFrame:
    """The busiest run's valid contributions passed through a batch function."""
    valid = _busiest_valid(spark, tables_dir).select("round", "part", "sent_at", "features")
    return agg.map_vector_batches(valid, "features", fn)


def round_allreduce_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round totals counting each worker once: its earliest valid contribution."""
    valid = valid_contributions(_rounds(spark, tables_dir))
    # Rows that tie on sent_at within a worker's round are identical, so any one will do.
    first = valid.groupBy("run_name", "round", "part").agg(
        F.min_by("features", "sent_at").alias("features")
    )
    sums = agg.vector_sum_by_key(first, ROUND_KEY)
    return sums.select("run_name", "round", "total", F.col("n_vectors").alias("n_parts"))


def round_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, round): rows, workers, re-sends, missing workers and invalid rows."""
    rows = with_validity(_rounds(spark, tables_dir))
    per_round = rows.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("part").alias("n_parts"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
    )
    per_run = rows.groupBy("run_name").agg(F.countDistinct("part").alias("expected_parts"))
    return per_round.join(per_run, "run_name").select(
        "run_name",
        "round",
        "n_rows",
        "n_parts",
        (F.col("n_rows") - F.col("n_parts")).alias("n_resent"),
        "expected_parts",
        (F.col("expected_parts") - F.col("n_parts")).alias("missing_parts"),
        "n_invalid",
    )


def round_stragglers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, round): arrival spread, late rows and the last worker to send."""
    rows = _rounds(spark, tables_dir)
    first = rows.groupBy(*ROUND_KEY).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.max(F.struct("sent_at", "part"))["part"].alias("last_part"),
    )
    late_cut = F.unix_micros("first_sent_at") + F.lit(LATE_AFTER_MS * 1000)
    late = (
        rows.select(*ROUND_KEY, "sent_at")
        .join(first.select(*ROUND_KEY, "first_sent_at"), ROUND_KEY)
        .groupBy(*ROUND_KEY)
        .agg(F.count_if(F.unix_micros("sent_at") > late_cut).alias("n_late"))
    )
    spread = F.floor(
        (F.unix_micros("last_sent_at") - F.unix_micros("first_sent_at")) / F.lit(1000)
    ).cast("bigint")
    return first.join(late, ROUND_KEY).select(
        "run_name",
        "round",
        "first_sent_at",
        "last_sent_at",
        spread.alias("spread_ms"),
        "n_late",
        "last_part",
    )


def profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, length range and unusable arrays of ``round_vectors.features``."""
    return agg.profile_vectors(_rounds(spark, tables_dir))


def round_status(rounds: DataFrame) -> DataFrame:
    """Per (run, round) over non-null arrays: ``reject`` reason or null.

    A round is rejected as ``ragged`` when its arrays differ in length, and as
    ``bad_value`` when any holds a null, NaN or infinite element.
    """
    f = F.col("features")
    present = rounds.filter(f.isNotNull())
    return present.groupBy(*ROUND_KEY).agg(
        F.when(F.min(F.size(f)) != F.max(F.size(f)), F.lit("ragged"))
        .when(F.bool_or(~F.coalesce(all_finite(f), F.lit(False))), F.lit("bad_value"))
        .alias("reject")
    )


def round_allreduce_job(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[np.ndarray], np.ndarray] | None = None,
    output_path: str | None = None,
    rejected_path: str | None = None,
) -> DataFrame:
    """Sum every round's contributions, rejecting ragged or invalid rounds.

    Null arrays are ignored.  Rows of rejected rounds are written with their
    reason to the rejected table; totals (``run_name, round, total,
    n_contrib``) are written to the output table and returned.  ``fn``, when
    given, transforms batches of contributions after validation and before
    summing.
    """
    rounds = _rounds(spark, tables_dir).filter(F.col("features").isNotNull())
    status = round_status(rounds)
    checked = rounds.join(status, ROUND_KEY)
    good = checked.filter(F.col("reject").isNull()).select(*ROUND_KEY, "features")
    if fn is not None:
        good = agg.map_vector_batches(good, "features", fn)
    totals = agg.vector_sum_by_key(good, ROUND_KEY).select(
        "run_name", "round", "total", F.col("n_vectors").alias("n_contrib")
    )
    root = new_work_dir(spark, "allreduce")
    out = output_path or f"{root}/totals"
    write_table(
        checked.filter(F.col("reject").isNotNull()).select(
            "run_name", "round", "part", "sent_at", F.col("reject").alias("reason")
        ),
        rejected_path or f"{root}/rejected",
    )
    write_table(totals, out)
    return spark.read.parquet(out)


def round_allreduce_mapped_job(
    spark: SparkSession,
    tables_dir: str,
    fn: Callable[[np.ndarray], np.ndarray] = identity,
) -> DataFrame:
    """The round all-reduce with a batch transform applied to each contribution first.

    Validation looks at the contributions as sent, before ``fn``.  With the
    default identity the rows equal ``round_allreduce_job``'s.
    """
    return round_allreduce_job(spark, tables_dir, fn=fn)


def round_allreduce_doubled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mapped all-reduce with every contribution doubled; each total is twice the plain one."""
    return round_allreduce_mapped_job(spark, tables_dir, fn=double_vectors)
