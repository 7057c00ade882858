"""Streaming round totals with a lateness rule.

Round vectors arrive in ``sent_at`` order.  A row is late when it was sent
more than ``late_after_ms`` after the first row of its ``(run_name, round)``;
late rows are counted but not summed.  A contribution is summed when it is on
time, non-null and non-empty with only finite values, and has its run's
expected length: the most frequent non-empty length of the run (ties to the
larger).

State lives in a snapshot per micro-batch: for every round its first send
time, late count and per-length sums; for every run its length counts; and the
latest send time seen (the stream's clock).  It grows with the number of rounds,
not of rows.  A round is first emitted when the clock has passed its on-time
window by ``final_after_ms``, or when the job flushes at the end of its input.
When later rows raise its late count or change its run's expected length, it is
emitted again, and the new row replaces the old one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.functions.parsing import all_finite
from vectorlab.operators.clustering import coordinate_sums
from vectorlab.session import path_exists
from vectorlab.streaming.common import SnapshotTable, run_to_completion

KEY = ["run_name", "round"]
STATE_DDL = (
    "kind string, run_name string, round int, len int, first_sent_at timestamp, "
    "n_late bigint, emitted boolean, total array<double>, n bigint, clock timestamp"
)
OUTPUT_DDL = "run_name string, round int, total array<double>, n_contrib bigint, n_late bigint"


def _micros(col: str):
    return F.unix_micros(F.col(col))


def _state_rows(kind: str, df: DataFrame) -> DataFrame:
    cols = {
        "kind": F.lit(kind),
        "run_name": F.lit(None).cast("string"),
        "round": F.lit(None).cast("int"),
        "len": F.lit(None).cast("int"),
        "first_sent_at": F.lit(None).cast("timestamp"),
        "n_late": F.lit(None).cast("bigint"),
        "emitted": F.lit(None).cast("boolean"),
        "total": F.lit(None).cast("array<double>"),
        "n": F.lit(None).cast("bigint"),
        "clock": F.lit(None).cast("timestamp"),
    }
    for c in df.columns:
        cols[c] = F.col(c)
    return df.select(*[cols[name].alias(name) for name in cols])


def _sum_arrays(df: DataFrame, keys: list[str]) -> DataFrame:
    """Element-wise sum of ``total`` and sum of ``n`` per key (arrays of a key share a length)."""
    counts = df.groupBy(*keys).agg(F.sum("n").alias("n"))
    sums = coordinate_sums(df, keys, "total").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("_p")
    )
    return counts.join(sums, keys, "left").select(
        *keys,
        F.coalesce(F.transform("_p", lambda p: p["total"]), F.array().cast("array<double>")).alias("total"),
        "n",
    )


def _expected_lengths(lens: DataFrame, name: str) -> DataFrame:
    """The most frequent length of each run (ties to the larger), as column ``name``."""
    best = F.max(F.struct("n", "len"))["len"]
    return lens.groupBy("run_name").agg(best.alias(name))


def _step(
    spark: SparkSession,
    prev: DataFrame,
    batch: DataFrame,
    late_after_ms: int,
    final_after_ms: int,
    flush: bool,
) -> tuple[DataFrame, DataFrame]:
    """One micro-batch: returns (rows to emit, next state)."""
    kind = F.col("kind")
    rounds_prev = prev.filter(kind == "round").select(*KEY, "first_sent_at", "n_late", "emitted")
    sums_prev = prev.filter(kind == "sum").select(*KEY, "len", "total", "n")
    lens_prev = prev.filter(kind == "len").select("run_name", "len", "n")
    clock_prev = prev.filter(kind == "clock").select("clock")

    rows = batch.select(*KEY, "sent_at", "features")
    firsts = rows.groupBy(*KEY).agg(F.min("sent_at").alias("_bmin"))
    rounds = rounds_prev.join(firsts, KEY, "full").select(
        *KEY,
        F.least("first_sent_at", "_bmin").alias("first_sent_at"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        F.coalesce("emitted", F.lit(False)).alias("emitted"),
        F.col("_bmin").isNotNull().alias("_touched"),
    )
    tagged = rows.join(rounds.select(*KEY, "first_sent_at"), KEY)
    late = _micros("sent_at") > _micros("first_sent_at") + F.lit(late_after_ms * 1000)
    f = F.col("features")
    non_empty = f.isNotNull() & (F.size(f) > 0)
    usable = non_empty & F.coalesce(all_finite(f), F.lit(False))
    late_counts = tagged.groupBy(*KEY).agg(F.count_if(late).alias("_late"))
    on_time = tagged.filter(~late & usable).select(
        *KEY, F.size(f).alias("len"), F.col("features").alias("total"), F.lit(1).cast("bigint").alias("n")
    )
    sums = _sum_arrays(on_time.unionByName(sums_prev), [*KEY, "len"])
    batch_lens = batch.filter(non_empty).groupBy("run_name", F.size(f).alias("len")).agg(
        F.count(F.lit(1)).alias("n")
    )
    lens = batch_lens.unionByName(lens_prev).groupBy("run_name", "len").agg(F.sum("n").alias("n"))
    rounds = rounds.join(late_counts, KEY, "left").select(
        *KEY, "first_sent_at", (F.col("n_late") + F.coalesce("_late", F.lit(0))).alias("n_late"), "emitted", "_touched"
    )
    # The stream's clock: the latest send time seen so far, one value.
    seen = rows.agg(F.max("sent_at").alias("t")).unionByName(
        clock_prev.select(F.col("clock").alias("t"))
    )
    clock_value = seen.agg(F.max("t").alias("t")).first()["t"]
    clock = spark.createDataFrame([(clock_value,)], "clock timestamp")
    horizon = F.lit((late_after_ms + final_after_ms) * 1000)
    if flush:
        final_flag = F.lit(True)
    elif clock_value is None:
        final_flag = F.lit(False)
    else:
        final_flag = _micros("first_sent_at") + horizon < F.unix_micros(F.lit(clock_value).cast("timestamp"))
    rounds = rounds.withColumn("_final", F.col("emitted") | final_flag)

    expected = _expected_lengths(lens, "_expected")
    lengths = expected.join(_expected_lengths(lens_prev, "_before"), "run_name", "left")
    changed = lengths.select("run_name", (~F.col("_expected").eqNullSafe(F.col("_before"))).alias("_changed"))
    finals = rounds.filter("_final").join(changed, "run_name", "left")
    finals = finals.filter(~F.col("emitted") | F.col("_touched") | F.coalesce("_changed", F.lit(False)))
    chosen = sums.join(expected, "run_name").filter(F.col("len") == F.col("_expected")).select(
        *KEY, "total", F.col("n").alias("n_contrib")
    )
    emit = finals.join(chosen, KEY, "left").select(
        *KEY,
        "total",
        F.coalesce("n_contrib", F.lit(0)).cast("bigint").alias("n_contrib"),
        "n_late",
    )
    known = rounds.select(*KEY, "first_sent_at", "n_late", F.col("_final").alias("emitted"))
    next_state = (
        _state_rows("round", known)
        .unionByName(_state_rows("sum", sums))
        .unionByName(_state_rows("len", lens))
        .unionByName(_state_rows("clock", clock.filter(F.col("clock").isNotNull())))
    )
    return emit, next_state


def latest_round_totals(emitted: DataFrame) -> DataFrame:
    """The newest row of every round that the job wrote to its output."""
    row = F.struct("total", "n_contrib", "n_late")
    newest = emitted.groupBy(*KEY).agg(F.max_by(row, "batch_id").alias("_row"))
    return newest.select(*KEY, "_row.total", "_row.n_contrib", "_row.n_late")


def streaming_round_totals(
    stream: DataFrame,
    output_path: str,
    state_path: str,
    checkpoint: str,
    late_after_ms: int = 600_000,
    final_after_ms: int = 86_400_000,
    flush: bool = True,
) -> DataFrame:
    """Sum on-time valid contributions per round from a stream; one row per round.

    Returns ``run_name, round, total, n_contrib, n_late`` for every emitted
    round.  With ``flush`` the result also has the rounds still open when the available
    input is consumed, as they stand; they are stored only once they are final.
    """
    spark = stream.sparkSession
    snaps = SnapshotTable(spark, state_path)
    empty_state = spark.createDataFrame([], STATE_DDL)

    def write_emitted(emit: DataFrame, batch_id: int) -> None:
        (
            emit.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = snaps.before(batch_id)
        prev = empty_state if prev is None else prev
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            emit, next_state = _step(spark, prev, rows, late_after_ms, final_after_ms, flush=False)
            snaps.write(next_state, batch_id)
            write_emitted(emit, batch_id)
        finally:
            rows.unpersist()

    run_to_completion(stream, process, checkpoint)
    # The output has no files, and so no schema of its own, until a round is emitted.
    stored = (
        latest_round_totals(spark.read.schema(f"{OUTPUT_DDL}, batch_id bigint").parquet(output_path))
        if path_exists(spark, output_path)
        else spark.createDataFrame([], OUTPUT_DDL)
    )
    last = snaps.latest() if flush else None
    if last is None:
        return stored
    # Open rounds are computed on read and not stored, so a later run goes on with them.
    nothing = spark.createDataFrame([], "run_name string, round int, sent_at timestamp, features array<double>")
    still_open, _ = _step(spark, last, nothing, late_after_ms, final_after_ms, flush=True)
    return stored.unionByName(still_open)
