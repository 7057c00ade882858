"""Near copies by an exact Jaccard join of word shingles over parity sketches.

A text is the set of its word shingles. Two sets that are similar enough differ in at
most D shingles, a bound that follows from their sizes. Each set's shingles are dealt by
hash into more than D segments and XOR-ed there, so two similar sets agree in at least one
whole segment: joining on segment values finds every pair. A second sketch of 512 parity
bits throws most false pairs out before shingles are compared, since it cannot differ in
more bits than the sets differ in shingles.

Texts with equal sets are one class from the start. Links are found in two rounds. The first
compares each set only with the smallest id that shares a segment value, the second all sets
that share one and are not connected yet. So a large group of near copies is never turned
into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.llm.components import connected_components
from vectorlab.llm.rolling import LOWER, mix, texts, window_hashes, word_bounds, word_hashes
from vectorlab.session import new_work_dir

SKETCH_BITS = 512
#: Bits of the sketch that pairs of long texts are held against before their shingles.
WIDE_BITS = 4096
#: Segments beyond D + 1, in percent of D and one more: a set with at most so many empty ones need
#: not be found by them. Empty segments are equal in unlike texts, so few sets may depend on them.
SPARE_PERCENT = 15
_LARGEST = 1 << 31
#: Ids up to which a list of documents is sent to all executors instead of shuffling texts.
BROADCAST_IDS = 500_000


def shingle_set(text: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; A-Z count as a-z.

    A text of fewer words is one shingle, a text without words has none.
    """
    text = LOWER[text]
    hashes = word_hashes(text, *word_bounds(text))
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(words, len(hashes))) + np.uint64(min(words, len(hashes))))


def size_bands(percent: int) -> np.ndarray:
    """Upper ends of the bands of set sizes; similar sets lie in one band or in neighbours."""
    ends = [percent // (100 - percent) - 1]  # up to here similar sets are equal
    while ends[-1] < _LARGEST:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return np.array(ends)


def segment_keys(shingles: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of a set: one for each segment value, for its own band and the next."""
    band = int(np.searchsorted(bands, len(shingles)))
    if band == 0:
        return np.zeros(0, dtype=np.uint64)
    keys = []
    for meeting in (band, band + 1):
        differ = 2 * int(bands[min(meeting, len(bands) - 1)]) * (100 - percent) // (100 + percent)
        spare = 1 + differ * SPARE_PERCENT // 100
        count = differ + 1 + spare
        # Shingles are sorted by hash, so each segment is a range of them.
        segment = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        names, values = segment[starts], np.bitwise_xor.reduceat(shingles, starts)
        if count - len(starts) > spare:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), names)
            names, values = np.append(names, empty), np.append(values, np.zeros(len(empty), np.uint64))
        keys.append(mix(values ^ mix(names, meeting)))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """So many bits, each the parity of the shingles that fall on it."""
    falls = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def shingle_hashes(text: str | Column, words: int) -> Column:
    """The shingle set of a text column as ``array<long>``."""

    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shingle_set(t, words).view(np.int64) for t in texts(batch)]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    return sets(text)


def wide_sketch(text: str | Column, words: int) -> Column:
    """Set size and a parity sketch of ``WIDE_BITS`` for each text: ``struct<n, bits>``."""

    @F.arrow_udf("struct<n:long,bits:array<long>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found = [], [np.zeros(0, np.int64)]
            for whole in texts(batch):
                shingles = shingle_set(whole, words)
                sizes.append(len(shingles))
                found.append(parity_sketch(shingles, WIDE_BITS))
            ends = np.arange(len(found)) * (WIDE_BITS // 64)
            bits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), bits], names=["n", "bits"])

    return sketches(text)


def _summaries(documents: DataFrame, words: int) -> DataFrame:
    """Per document: set size, 128 bits that name the set, and its sketch."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch.column(1)):
                shingles = shingle_set(text, words)
                names = [mix(shingles, seed).sum(dtype=np.uint64).view(np.int64) for seed in (101, 102)]
                rows.append([len(shingles), *names, *parity_sketch(shingles)])
            table = np.array(rows, dtype=np.int64).reshape(len(rows), 3 + SKETCH_BITS // 64)
            columns = [pa.array(np.ascontiguousarray(column)) for column in table.T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names_of)

    bits = [f"s{i}" for i in range(SKETCH_BITS // 64)]
    names_of = ["doc_id", "n_shingles", "set_a", "set_b", *bits]
    schema = ", ".join(f"{name} long" for name in names_of)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(summarize, schema)


def _keys(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """A row ``key, id`` for every segment value of every document."""
    bands = size_bands(percent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few documents at a time, since each has hundreds of keys.
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                keys = [segment_keys(shingle_set(t, words), bands, percent).view(np.int64) for t in texts(part.column(1))]
                names = np.repeat(part.column(0).to_numpy(), [len(k) for k in keys])
                if len(names):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(names)], names=["key", "id"])

    return documents.select("id", "text").mapInArrow(deal, "key long, id long")


def _sized(ids: DataFrame) -> DataFrame:
    """Marks checkpointed ids for broadcast when they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _shared_keys(keys: DataFrame) -> DataFrame:
    """``key, id, least`` for keys that occur more than once; ``least`` is the key's smallest id."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        going_on = None  # key and smallest id of a run handed on in part
        for batch in batches:
            key = np.append(held[0], batch.column(0).to_numpy())
            name = np.append(held[1], batch.column(1).to_numpy())
            if not len(key):
                continue
            starts = np.append(True, key[1:] != key[:-1])
            least = name[starts][np.cumsum(starts) - 1]
            repeated = ~starts | ~np.append(starts[1:], True)
            if going_on is not None and key[0] == going_on[0]:
                least[key == key[0]] = going_on[1]
                repeated[0] = True
            # The last row waits for the next batch unless it is known to be repeated.
            waits = not repeated[-1]
            held = (key[-1:], name[-1:]) if waits else (key[:0], name[:0])
            going_on = None if waits else (key[-1], least[-1])
            found = [pa.array(column[repeated]) for column in (key, name, least)]
            yield pa.RecordBatch.from_arrays(found, names=["key", "id", "least"])

    ordered = keys.repartition("key").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(shared, "key long, id long, least long")


def find_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``, one row per input row; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Texts without words are linked with
    nothing, nor are rows without a ``doc_id``; rows that share a ``doc_id`` count as linked.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "near-copies")
    _summaries(documents, words).write.parquet(f"{path}/summaries")
    summaries = spark.read.parquet(f"{path}/summaries")
    named = summaries.where("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id")).checkpoint()

    # One text of each class takes part in the join.
    named_texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    others = named.join(classes.select("id", "set_a", "set_b"), ["set_a", "set_b"]).where("doc_id <> id")
    others = others.select(F.col("doc_id").alias("id")).distinct().checkpoint()
    others = others.join(classes.select("id"), "id", "left_anti").checkpoint()
    keys = _keys(named_texts.join(_sized(others), "id", "left_anti"), words, percent)
    # Parquet takes less room than a checkpoint for so many short rows.
    _shared_keys(keys).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    bits = [f"s{i}" for i in range(SKETCH_BITS // 64)]
    sharing = shared.select("id").distinct().checkpoint()
    sketches = named.select(F.col("doc_id").alias("id"), F.struct("n_shingles", *bits).alias("sketch"))
    sketches = sketches.join(sharing, "id").distinct().checkpoint()
    def near(a: str, b: str) -> Column:
        """Whether sizes and sketches allow the similarity."""
        differ = F.lit(0)
        for s in bits:
            differ += F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}")))
        sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
        small, large = F.least(*sizes), F.greatest(*sizes)
        return (differ * (100 + percent) <= (small + large) * (100 - percent)) & (small * 100 >= large * percent)

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose whole shingle sets are similar enough.

        Texts are read again for the ids in question, so that no shingle set is stored.
        """
        pairs = pairs.distinct().checkpoint()
        asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
        wide = named_texts.join(_sized(asked), "id").select("id", wide_sketch("text", words).alias("wide")).checkpoint()
        of = lambda end: wide.select(F.col("id").alias(end), F.col("wide").alias(f"{end}_wide"))
        bits_apart = F.zip_with("a_wide.bits", "b_wide.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        differ = F.aggregate(bits_apart, F.lit(0), lambda total, n: total + n)
        allowed = differ * (100 + percent) <= (F.col("a_wide.n") + F.col("b_wide.n")) * (100 - percent)
        close = pairs.join(of("a"), "a").join(of("b"), "b").where(allowed).select("a", "b").distinct().checkpoint()

        left = named_texts.withColumnRenamed("id", "a").join(_sized(close), "a")
        right = named_texts.withColumnRenamed("id", "b").join(_sized(close.select("b").distinct()), "b")
        both = left.select("a", "b", shingle_hashes("text", words).alias("x")).join(
            right.select("b", shingle_hashes("text", words).alias("y")), "b"
        )
        common = F.size(F.array_intersect("x", "y"))
        return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")

    # Sketches are joined to distinct pairs, not to the many keys that a pair shares.
    to_least = shared.where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    for end in ("a", "b"):
        to_least = to_least.join(sketches.select(F.col("id").alias(end), F.col("sketch").alias(f"{end}_sketch")), end)
    first = linked(to_least.where(near("a_sketch", "b_sketch")).select("a", "b")).checkpoint()

    members = shared.select("key", "id").join(_sized(connected_components(first)), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    # The smallest id of a key has met all others, so only keys of three or more documents
    # that are not all connected yet can add a link.
    ends = members.groupBy("key").agg(
        F.count("id").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    left_over = members.join(ends.where("n > 2 and low < high").select("key"), "key").join(sketches, "id")
    apart = (F.col("a.component") < F.col("b.component")) & near("a.sketch", "b.sketch")
    rest = left_over.alias("a").join(left_over.alias("b"), (F.col("a.key") == F.col("b.key")) & apart)
    second = linked(rest.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    found = connected_components(first.unionByName(second))
    joined = classes.join(found, "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return summaries.join(joined, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest ``doc_id`` of each group, all columns unchanged.

    Rows without a ``doc_id`` stay; of rows that share the one that stays, one stays.
    """
    found = find_near_copies(documents, words, percent)
    gone = found.where("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    left = documents.join(_sized(gone), "doc_id", "left_anti").select(documents.columns)
    # Only rows that share a doc_id are shuffled to choose among them.
    several = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    several = _sized(several.select("doc_id").checkpoint())
    order = Window.partitionBy("doc_id").orderBy("text")
    chosen = left.join(several, "doc_id", "left_semi").withColumn("_nth", F.row_number().over(order)).where("_nth = 1")
    return left.join(several, "doc_id", "left_anti").select(documents.columns).unionByName(chosen.select(documents.columns))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return find_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
