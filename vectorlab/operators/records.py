"""Operators on keyed records: gather, last match per group, integer means.

These follow a keyed-record benchmark in which every task produces a record
(host name, start time, integer payload, end time) under a key, the records
are gathered by key, and the age of the last record made on a given host is
reported per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gather_by_key(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[str],
    records_col: str = "records",
) -> DataFrame:
    """One row per group: ``keys, records, n_records``.

    ``records`` holds a struct of ``cols`` for every row of the group, sorted by
    ``order_by`` (which should identify a row within the group); nothing is
    dropped or changed.  Spark collects partial lists inside each partition
    before the shuffle, but a group's list is one value, so the largest group
    is assembled by a single task and must fit in its memory.
    """
    keys, cols, order_by = list(keys), list(cols), list(order_by)
    sort_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in cols]).alias("_r"))
    grouped = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(packed)).alias("_sorted"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.select(
        *keys,
        F.transform("_sorted", lambda s: s["_r"]).alias(records_col),
        "n_records",
    )


# Largest number of groups whose chunk boundaries are broadcast to every task.
MAX_BROADCAST_GROUPS = 200_000


def gather_by_key_chunked(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    order_by: Sequence[str],
    records_per_chunk: int = 100_000,
    accuracy: int = 10_000,
    records_col: str = "records",
) -> DataFrame:
    """Gather each group into ordered chunks of about ``records_per_chunk`` records.

    Returns ``keys, chunk, records, n_records``: reading a group's chunks in
    ``chunk`` order gives its records sorted by ``order_by``.  A group small
    enough for one chunk is gathered as in ``gather_by_key``.  A larger group
    is cut into ranges of its first ordering column at approximate quantiles
    (computed with bounded sketches), so no task ever holds more than about
    one chunk; records with equal first ordering values stay in one chunk.
    """
    keys, order_by = list(keys), list(order_by)
    if records_per_chunk < 1:
        raise ValueError("records_per_chunk must be positive")
    first = order_by[0]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n").alias("m")).first()["m"] or 0
    pieces = max(1, -(-largest // records_per_chunk))
    if pieces == 1:
        gathered = gather_by_key(df, keys, cols, order_by, records_col)
        return gathered.select(*keys, F.lit(0).alias("chunk"), records_col, "n_records")
    big = sizes.filter(F.col("_n") > F.lit(records_per_chunk)).select(*keys)
    # Every large group holds more than records_per_chunk rows, so there are at
    # most rows / records_per_chunk of them; broadcast them when that is small.
    few = big.count() <= MAX_BROADCAST_GROUPS

    def small_side(frame: DataFrame) -> DataFrame:
        return F.broadcast(frame) if few else frame

    grid = [i / pieces for i in range(1, pieces)]
    bounds = (
        df.join(small_side(big), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx(first, grid, accuracy).alias("_bounds"))
    )
    tagged = df.join(small_side(bounds), keys, "left").withColumn(
        "chunk",
        F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(
            F.size(F.filter("_bounds", lambda b: b < F.col(first)))
        ),
    )
    sort_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    packed = F.struct(*sort_fields, F.struct(*[F.col(c) for c in cols]).alias("_r"))
    grouped = tagged.groupBy(*keys, "chunk").agg(
        F.array_sort(F.collect_list(packed)).alias("_sorted"),
        F.count(F.lit(1)).alias("n_records"),
    )
    return grouped.select(
        *keys,
        F.col("chunk").cast("int").alias("chunk"),
        F.transform("_sorted", lambda s: s["_r"]).alias(records_col),
        "n_records",
    )


def last_match_elapsed(
    df: DataFrame,
    keys: Sequence[str],
    match: Column,
    time_col: str,
    as_of: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Per group: ``keys, elapsed_ms, matched``.

    The last matching row is the one with the greatest ``time_col``, ties to
    the greatest ``order_by`` values; ``elapsed_ms = as_of - its time``, or 0
    when no row of the group matches.  Unmatched groups are kept: the match
    is a filter inside the aggregate, not before it, and the aggregate is
    combined partially in every partition, so a hot key costs no more than others.
    """
    latest = F.max(F.when(match, F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in order_by])))
    grouped = df.groupBy(*keys).agg(latest.alias("_last"))
    last_time = F.col("_last.t")
    return grouped.select(
        *keys,
        F.coalesce(F.lit(int(as_of)) - last_time, F.lit(0)).cast("bigint").alias("elapsed_ms"),
        F.col("_last").isNotNull().alias("matched"),
    )


HOUR_MS = 3_600_000


def load_by_hour(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group and full UTC hour: ``keys, hour_start, n_records, run_ms, busy_ms, peak``.

    A row runs from ``start`` up to, but not including, ``end`` (epoch milliseconds); rows that
    do not end after they start are left out.  ``run_ms`` adds up their running times within
    the hour, ``busy_ms`` is how long at least one ran, and ``peak`` the most at one moment.

    Starts and ends are first added up for each millisecond.  So the ordered window over an
    hour holds at most one row for each of its milliseconds, however many rows the group has.
    """
    keys = list(keys)
    since, until, hour = F.col("_since"), F.col("_until"), F.col("_hour")

    def hour_of(ms: Column) -> Column:
        return ms - F.pmod(ms, F.lit(HOUR_MS))

    running = df.select(*keys, F.col(start).alias("_since"), F.col(end).alias("_until")).where(until > since)
    hours = running.select("*", F.explode(F.sequence(hour_of(since), hour_of(until - 1), F.lit(HOUR_MS))).alias("_hour"))
    turns = F.array(
        F.struct((F.greatest(since, hour) - hour).alias("_at"), F.lit(1).alias("_change"), F.lit(1).alias("_new")),
        F.struct((F.least(until, hour + HOUR_MS) - hour).alias("_at"), F.lit(-1).alias("_change"), F.lit(0).alias("_new")),
    )
    moments = hours.select(*keys, "_hour", F.inline(turns)).groupBy(*keys, "_hour", "_at").agg(
        F.sum("_change").alias("_change"), F.sum("_new").alias("_new")
    )
    by_time = Window.partitionBy(*keys, "_hour").orderBy("_at")
    levels = moments.select(
        *keys,
        "_hour",
        "_new",
        F.sum("_change").over(by_time).alias("_level"),
        (F.lead("_at").over(by_time) - F.col("_at")).alias("_ms"),
    )
    return levels.groupBy(*keys, "_hour").agg(
        F.sum("_new").alias("n_records"),
        F.sum(F.col("_level") * F.col("_ms")).alias("run_ms"),
        F.sum(F.when(F.col("_level") > 0, F.col("_ms"))).alias("busy_ms"),
        F.max("_level").alias("peak"),
    ).select(*keys, F.timestamp_millis("_hour").alias("hour_start"), "n_records", "run_ms", "busy_ms", "peak")


def mean_elapsed(df: DataFrame, col: str = "elapsed_ms") -> DataFrame:
    """One row: ``n, total_ms, mean_ms`` with the mean truncated toward zero."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("total_ms"),
    ).select("n", "total_ms", truncated_div("total_ms", "n").alias("mean_ms"))


def truncated_div(num: str, den: str) -> Column:
    """``num div den`` for two named integer columns: truncated toward zero, null for 0."""
    # Spark's integral division follows the JVM and truncates toward zero.
    return F.when(F.col(den) != 0, F.expr(f"`{num}` div `{den}`"))
