"""Building blocks for restartable Structured Streaming jobs.

Every streaming job here runs ``foreachBatch`` with a checkpoint location, so
Spark replays an unfinished micro-batch with the same id and the same rows
after a stop.  The sinks make that replay harmless:

* ``OncePerKeySink`` appends rows keyed by ``(file_path, line_no)``.  A batch
  writes its own partition ``batch_id=<n>`` with dynamic partition overwrite,
  so a replay replaces what the interrupted attempt wrote, and rows already
  written by an earlier batch are removed by an anti-join that reads only the
  partitions of the same file date.
* ``SnapshotTable`` keeps small state (per-cluster sums, per-group latest
  records) as one complete snapshot per batch.  Batch ``n`` reads the newest
  snapshot older than ``n`` and writes snapshot ``n``, so a replay recomputes
  the same snapshot; snapshots it wrote before the previous one are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.session import list_dir, path_exists, remove_own

LINE_KEY = ["file_path", "line_no"]
#: The columns by which written rows are found again.
WRITTEN_KEYS = "file_path string, line_no bigint, file_date string, batch_id int"


def file_date(col: str = "file_path"):
    """The ``dt=YYYY-MM-DD`` segment of a file path, or ``none``."""
    found = F.regexp_extract(F.col(col), r"dt=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(found == F.lit(""), F.lit("none")).otherwise(found)


def file_dates(dated: DataFrame) -> list[str]:
    """The distinct values of ``file_date``."""
    return [r["file_date"] for r in dated.select("file_date").distinct().collect()]


def run_to_completion(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything available in ``stream`` and stop.

    ``availableNow`` splits the backlog into bounded micro-batches and stops
    when it is consumed; a later call resumes from ``checkpoint``.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class OncePerKeySink:
    """A Parquet table that holds each ``(file_path, line_no)`` at most once."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    def _exists(self) -> bool:
        return path_exists(self.spark, self.path) and any(
            n.startswith("file_date=") for n in list_dir(self.spark, self.path)
        )

    def fresh(self, rows: DataFrame, batch_id: int, dates: Sequence[str] | None = None) -> DataFrame:
        """``rows`` without keys that an earlier batch already wrote.

        Rows that have their ``file_date`` already come with the ``dates`` that occur in them, so that
        they are not read again to find these.
        """
        dated = rows.withColumn("file_date", file_date()) if dates is None else rows
        if not self._exists():
            return dated
        dates = file_dates(dated) if dates is None else dates
        if not dates:
            return dated
        earlier = (
            self.spark.read.schema(WRITTEN_KEYS)
            .parquet(self.path)
            .filter(F.col("file_date").isin(dates) & (F.col("batch_id") < F.lit(batch_id)))
            .select(*LINE_KEY)
        )
        return dated.join(earlier, LINE_KEY, "left_anti")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch, replacing that batch's earlier attempt."""
        out = rows
        if "file_date" not in out.columns:
            out = out.withColumn("file_date", file_date())
        (
            out.select(*self.columns, "file_date", F.lit(batch_id).alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_date", "batch_id")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """The table's rows without the bookkeeping columns."""
        if not self._exists():
            return None
        return self.spark.read.parquet(self.path).select(*self.columns)


class SnapshotTable:
    """Small state kept as one complete Parquet snapshot per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _ids(self) -> list[int]:
        ids = []
        for n in list_dir(self.spark, self.path):
            if n.startswith("batch=") and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"):
                ids.append(int(n.split("=", 1)[1]))
        return sorted(ids)

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest complete snapshot written by a batch older than ``batch_id``."""
        older = [i for i in self._ids() if i < batch_id]
        if not older:
            return None
        return self.spark.read.parquet(f"{self.path}/batch={older[-1]}")

    def latest(self) -> DataFrame | None:
        ids = self._ids()
        return self.spark.read.parquet(f"{self.path}/batch={ids[-1]}") if ids else None

    def write(self, state: DataFrame, batch_id: int) -> None:
        """Write snapshot ``batch_id`` and drop older ones this object wrote.

        The newest older snapshot is kept, since a replay of this batch starts
        from it; snapshots from earlier runs are left alone.
        """
        state.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        older = sorted(i for i in self._written if i < batch_id)
        for stale in older[:-1]:
            remove_own(self.spark, f"{self.path}/batch={stale}")
        self._written = older[-1:] + [batch_id]
