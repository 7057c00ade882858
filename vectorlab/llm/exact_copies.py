"""Exact deduplication as a stream with keyed state on disk.

Every document is reduced to the digest of its text with each run of white space as
one space. A stream of these digests keeps one state entry per digest, without expiry:
the row to keep, where its content lies, and how many rows had the digest. Only rows
whose digest occurs again have their full bytes compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.session import new_work_dir

#: State in RocksDB, on disk; without space set aside for each of its many small stores.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_FINGERPRINT = "row long, doc_id long, file string, digest string"


def plain_text(text: str | Column = "text") -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fold_digests(spark: SparkSession, landing: str, state: str, per_batch: int = 64 << 30) -> DataFrame:
    """Fold all new files of fingerprints into the state and return the state.

    The state lies under ``state``. A stopped run goes on where it ended, and files that
    arrive later are added to the same entries. One row per digest: ``digest, keep``
    (the smallest ``doc_id``, with its row and file) and ``group_size``.
    """
    before = {key: spark.conf.get(key, None) for key in _STORE}
    for key, value in _STORE.items():
        spark.conf.set(key, value)
    try:
        arriving = spark.readStream.schema(_FINGERPRINT).option("maxBytesPerTrigger", str(per_batch))
        groups = arriving.parquet(landing).groupBy("digest").agg(
            F.min(F.struct("doc_id", "row", "file")).alias("keep"), F.count("*").alias("group_size")
        )
        query = (
            groups.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    entries = spark.read.format("statestore").load(state)
    columns = entries.schema["value"].dataType.names
    return entries.select(
        "key.digest", F.col(f"value.`{columns[0]}`").alias("keep"),
        F.col(f"value.`{columns[1]}`").alias("group_size"),
    )


def find_copies(documents: DataFrame, digest=sha256, work_dir: str | None = None) -> DataFrame:
    """Say for every row which row of equal text stays.

    Returns ``doc_id, keep_id, group_size, kept, digest``, one row per input row. Of
    equal texts the smallest ``doc_id`` stays (null before any other); of rows that also
    repeat the ``doc_id``, one stays. Null and empty texts are equal. ``digest`` turns the
    normalised text into a string; texts that only share a digest are told apart.
    """
    spark = documents.sparkSession
    work = work_dir or new_work_dir(spark, "exact-copies")
    prepared = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.input_file_name().alias("file"), digest(plain_text()).alias("digest"),
    )
    prepared.write.parquet(f"{work}/fingerprints")
    rows = spark.read.schema(_FINGERPRINT).parquet(f"{work}/fingerprints")
    groups = fold_digests(spark, f"{work}/fingerprints", f"{work}/state")
    decided = rows.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest",
    )

    # Full bytes of all rows whose digest occurs more than once, equal ones combined early.
    hits = decided.where("group_size > 1").select(F.col("doc_id").alias("hit_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), plain_text().alias("text"))
    met = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_semi")
    met = met.withColumn("digest", digest(F.col("text")))
    equal = met.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    shared = equal.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        return decided
    shared = shared.checkpoint()
    order = Window.partitionBy("digest", "text", "doc_id").orderBy("doc_id")
    apart = (
        met.join(shared, "digest", "left_semi").join(equal, ["digest", "text"])
        .withColumn("nth", F.row_number().over(order))
        .select(
            "doc_id", "keep_id", F.col("n").alias("group_size"),
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "digest",
        )
    )
    return decided.join(shared, "digest", "left_anti").select(apart.columns).unionByName(apart)


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns unchanged."""
    # The documents travel as one column, so none of theirs can clash with what is joined.
    whole = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"), sha256(plain_text()).alias("digest"),
    )
    kept = find_copies(documents).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("kept_digest"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("kept_digest"))
    once = Window.partitionBy("doc_id", "digest").orderBy("doc_id")
    chosen = whole.join(kept, stays, "left_semi").withColumn("nth", F.row_number().over(once)).where("nth = 1")
    return chosen.select("row.*")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the document of equal text that stays."""
    found = find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumnRenamed("digest", "text_sha256")
