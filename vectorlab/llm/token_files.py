"""Token files: one long array of ids with Elias-Fano encoded document boundaries.

A token file is a Parquet folder of segments. Each segment holds the ids of
consecutive documents, back to back, and where each document ends. The ends only
grow, so their low bits are stored as they are and their high bits in unary: about
two bits a document more than the low bits, instead of 64. Spark's writer stores the
segments, so any file system that Spark reaches will do and a lost executor's
segments are written again.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.llm.subwords import worker_encoder
from vectorlab.session import new_work_dir

#: One in so many boundaries has the position of its high bit stored.
SELECT_STEP = 256
_HEAD = "<QQB"  # documents, ids, low bits of each end

SEGMENT = (
    "part int, first_id long, n_ids long, id_bytes int, "
    "doc_ids array<long>, boundaries binary, ids binary"
)


def pack_boundaries(ends: np.ndarray) -> bytes:
    """Elias-Fano form of a non-decreasing array of document ends."""
    n, top = len(ends), int(ends[-1]) if len(ends) else 0
    low = max(0, (top // max(n, 1)).bit_length() - 1)
    bits = (ends[:, None] >> np.arange(low)) & 1
    high = (ends >> low) + np.arange(n)
    unary = np.zeros(int(high[-1]) + 1 if n else 0, dtype=np.uint8)
    unary[high] = 1
    samples = high[::SELECT_STEP].astype("<u4").tobytes()
    lows = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return struct.pack(_HEAD, n, top, low) + lows + samples + np.packbits(unary, bitorder="little").tobytes()


class Boundaries:
    """Reads document ends out of their Elias-Fano form."""

    def __init__(self, packed: bytes) -> None:
        self.n, self.top, self.low = struct.unpack_from(_HEAD, packed)
        lows = -(-self.n * self.low // 8)
        steps = -(-self.n // SELECT_STEP)
        raw = np.frombuffer(packed, dtype=np.uint8, offset=struct.calcsize(_HEAD))
        self.lows = raw[:lows]
        self.samples = np.frombuffer(raw[lows : lows + 4 * steps].tobytes(), dtype="<u4")
        self.unary = raw[lows + 4 * steps :]

    def _low(self, i: int) -> int:
        at = np.arange(i * self.low, (i + 1) * self.low)
        return int(((self.lows[at >> 3] >> (at & 7)) & 1).astype(np.int64) @ (1 << np.arange(self.low)))

    def ends(self) -> np.ndarray:
        """The ends of all documents, read in one go."""
        at = np.flatnonzero(np.unpackbits(self.unary, bitorder="little"))[: self.n]
        bits = np.unpackbits(self.lows, count=self.n * self.low, bitorder="little").reshape(self.n, self.low)
        return (at - np.arange(self.n) << self.low) + bits @ (1 << np.arange(self.low))

    def select(self, i: int) -> int:
        """The end of document i, found from the nearest stored position."""
        seen, at = i - i % SELECT_STEP, int(self.samples[i // SELECT_STEP])
        byte = at // 8
        word = int(self.unary[byte]) >> at % 8 << at % 8
        while seen + word.bit_count() <= i:
            seen += word.bit_count()
            byte += 1
            word = int(self.unary[byte])
        for _ in range(i - seen):
            word &= word - 1
        high = 8 * byte + (word & -word).bit_length() - 1
        return (high - i << self.low) + self._low(i)


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode every text and write all ids in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null or empty text has that id alone; rows
    with equal ``doc_id`` are ordered by text, and a null ``doc_id`` comes first.
    """
    from tokenizers import Tokenizer

    wide = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) > 1 << 16
    code = "<u4" if wide else "<u2"
    kind = pa.schema(
        [
            ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())), ("boundaries", pa.binary()), ("ids", pa.binary()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for ids, sizes in encoder.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                row = {
                    "part": part, "first_id": first, "n_ids": len(ids), "id_bytes": np.dtype(code).itemsize,
                    "doc_ids": batch.column(0)[done : done + len(sizes)].to_pylist(),
                    "boundaries": pack_boundaries(np.cumsum(sizes + 1)), "ids": ids.astype(code).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=kind)
                first, done = first + len(ids), done + len(sizes)

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it, over all segments; ``ids``
    are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each writing task, however many segments and documents there are.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                ends = Boundaries(get("boundaries")).ends()
                starts = np.append(0, ends[:-1])
                ids = np.frombuffer(get("ids"), dtype=f"<u{get('id_bytes')}").astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(get("doc_ids"), pa.int64()),
                        pa.array(starts + get("first_id") + get("offset"), pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    located = segments.join(F.broadcast(offsets), "part")
    return located.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def document_offsets(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the token file of all documents, then report from it where each one lies."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = out_dir or new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, definition)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
