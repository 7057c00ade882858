"""Pack documents into few sequences of bounded length by exact complements.

Lengths are whole numbers up to the limit, so however many pieces there are, what decides
the packing is a table of how many pieces have each length. It is packed on the driver: the
longest pieces first, each with one, two or three others that fill its gap exactly, and what
finds no such partners by best fit. A combination is used as often as its pieces last, so
there are a few thousand combinations at most. Spark counts the pieces and tells each one,
by its rank among the pieces of its length, where it goes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.llm.subwords import worker_encoder
from vectorlab.session import new_work_dir

MAX_TOKENS = 2048


class Complements:
    """Lengths that are still available, with the sums of two of them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()
        here = counts > 0
        # How many ways two available lengths add up to each sum; a length meets itself if it occurs twice.
        self.pairs = np.round(np.convolve(here.astype(float), here.astype(float))).astype(np.int64)
        once = np.flatnonzero(counts == 1)
        self.pairs[2 * once] -= 1

    def take(self, length: int, times: int) -> None:
        """Use up pieces of a length, and forget the sums that they no longer make."""
        before = self.counts[length]
        left = self.counts[length] = before - times
        if before > 1 >= left:
            self.pairs[2 * length] -= 1
        if left == 0:
            others = np.flatnonzero(self.counts)
            self.pairs[others + length] -= 2

    def pair(self, gap: int) -> list[int]:
        """Two available lengths that add up to the gap, as unequal as possible."""
        if self.pairs[gap] <= 0:
            return []
        low = np.arange(1, gap // 2 + 1)
        fits = (self.counts[low] > 0) & (self.counts[gap - low] > np.where(2 * low == gap, 1, 0))
        return [gap - int(low[fits][0]), int(low[fits][0])]

    def triple(self, gap: int) -> list[int]:
        """Three available lengths that add up to the gap, the first as long as possible."""
        longest = np.arange(gap - 2, (gap - 1) // 3, -1)
        for a in longest[(self.counts[longest] > 0) & (self.pairs[gap - longest] > 0)].tolist():
            rest = self.pair(gap - a)
            if rest and self.counts[a] >= 1 + rest.count(a):
                return [a, *rest]
        return []

    def fill(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill a gap exactly; none if there are none."""
        if gap <= 0:
            return []
        return [gap] if self.counts[gap] else self.pair(gap) or self.triple(gap)


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often to use each; ``counts[n]`` pieces have length n.

    The limit of a sequence is the largest index. Every piece is in exactly one sequence.
    """
    limit, plan = len(counts) - 1, []
    left = Complements(counts)
    for length in range(limit, 0, -1):
        while left.counts[length]:
            chosen, gap = [length], limit - length
            left.take(length, 1)
            while gap:
                more = left.fill(gap)
                if not more:  # the longest piece that fits, and then try again
                    fitting = np.flatnonzero(left.counts[: gap + 1])
                    if not len(fitting):
                        break
                    more = [int(fitting[-1])]
                for n in more:
                    left.take(n, 1)
                chosen += more
                gap -= sum(more)
            uses = {n: chosen.count(n) for n in chosen}
            again = min(int(left.counts[n]) // use for n, use in uses.items())
            for n, use in uses.items():
                if again:
                    left.take(n, again * use)
            plan.append((chosen, again + 1))
    return plan


def _places(plan: list[tuple[list[int], int]], limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces go, as runs of ranks: length and first rank as one number, first sequence, and offset."""
    used, rows, sequence = [0] * (limit + 1), [], 0
    for chosen, times in plan:
        offset = 0
        for n in chosen:
            rows.append((n << 48 | used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    first, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
    return first, sequences, offsets


def assign_sequences(pieces: DataFrame, limit: int = MAX_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, in place of columns of these names.

    ``length`` must lie between 1 and the limit. Each piece is in one sequence; those of a
    sequence lie back to back from offset 0. Pieces are written once, so that a repeated
    task finds them in the same order.
    """
    spark = pieces.sparkSession
    path = new_work_dir(spark, "pieces")
    row = F.struct(*(F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")))
    marked = pieces.select(row.alias("row"), F.col("length").cast("int").alias("length"))
    marked.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nth")).write.parquet(path)
    placed = spark.read.parquet(path)

    # Pieces of one length are numbered within the task that wrote them, after those of earlier tasks.
    sizes = placed.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("nth"))
    ranked = placed.withColumn("nth", within).join(offsets, ["length", "part"])

    counts = np.zeros(limit + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        if not 1 <= length <= limit:
            raise ValueError(f"a piece has length {length}, which is not between 1 and {limit}")
        counts[length] = n
    first, sequences, starts = _places(plan_sequences(counts), limit)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        number = lengths.to_numpy().astype(np.int64) << 48 | ranks.to_numpy()
        run = np.searchsorted(first, number, side="right") - 1
        found = [sequences[run] + number - first[run], starts[run]]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    rank = F.col("before") + F.col("nth") - 1
    return ranked.select("row", place("length", rank).alias("place")).select("row.*", "place.*")


def cut_documents(documents: DataFrame, definition: str, limit: int = MAX_TOKENS, end_id: int = 0) -> DataFrame:
    """The token ids of every text in pieces of at most ``limit``: ``doc_id, piece, start, length, ids``.

    ``end_id`` follows each document, so null and empty texts have one piece of one id. In a
    longer document the first piece takes what is over and the others are full. ``ids`` are
    little-endian unsigned 32-bit integers, and ``start`` counts the document's ids before.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            done = 0
            for ids, sizes in encoder.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                count = -(-sizes // limit)
                which = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(which)) - (np.cumsum(count) - count)[which]
                over = sizes - (count - 1) * limit
                start = np.where(piece > 0, over[which] + (piece - 1) * limit, 0)
                length = np.where(piece > 0, limit, over[which])
                ends = np.append(0, np.cumsum(length) * 4)
                raw = pa.Array.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
                )
                doc = batch.column(0).slice(done, len(sizes)).take(pa.array(which))
                columns = [doc, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), raw.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                done += len(sizes)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def join_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence, ``sequence_id, n_tokens, ids``, from packed pieces that still have their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return joined.select("sequence_id", "n_tokens", ids.alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies when all are packed into sequences of 2048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    pieces = cut_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition)
    return assign_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
