"""Streaming last-match latency over arriving host records.

Records arrive in ``record_id`` order while their ``time`` is not ordered, so
nothing is dropped for lateness: Spark's streaming aggregation keeps, per
``(trial, key)``, the latest matching ``(time, record_id)`` in its
checkpointed state store.  Each micro-batch emits the groups it changed
(update mode) and merges them into a snapshot of all groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.streaming.common import SnapshotTable

GROUP_KEY = ["trial", "key"]


def streaming_last_match(
    stream: DataFrame,
    host: str | None,
    as_of: int,
    state_path: str,
    checkpoint: str,
) -> DataFrame:
    """Per (trial, key): ``elapsed_ms`` at ``as_of`` since the last record from ``host``.

    ``matched`` is false and ``elapsed_ms`` 0 for groups without such a record.
    Returns the result over everything processed so far.
    """
    spark = stream.sparkSession
    match = F.lit(False) if host is None else F.coalesce(F.col("hostname") == F.lit(host), F.lit(False))
    latest = stream.groupBy(*GROUP_KEY).agg(
        F.max(F.when(match, F.struct(F.col("time").alias("t"), F.col("record_id").alias("id")))).alias("last")
    )
    snapshots = SnapshotTable(spark, state_path)

    def process(changed: DataFrame, batch_id: int) -> None:
        prev = snapshots.before(batch_id)
        merged = changed
        if prev is not None:
            # One join reads the changed groups once; reading them again would run the aggregation again.
            # A changed group's latest match is never older than the one before.
            both = prev.withColumnRenamed("last", "before").join(changed, GROUP_KEY, "full_outer")
            merged = both.select(*GROUP_KEY, F.coalesce("last", "before").alias("last"))
        snapshots.write(merged, batch_id)

    query = latest.writeStream.outputMode("update").foreachBatch(process).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    final = snapshots.latest()
    if final is None:
        return spark.createDataFrame([], "trial int, key int, elapsed_ms bigint, matched boolean")
    return final.select(
        *GROUP_KEY,
        F.coalesce(F.lit(int(as_of)) - F.col("last.t"), F.lit(0)).cast("bigint").alias("elapsed_ms"),
        F.col("last").isNotNull().alias("matched"),
    )

