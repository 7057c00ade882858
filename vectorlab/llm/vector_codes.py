"""Compress vectors to short codes with codebooks fitted in exact integer arithmetic.

Each vector is cut into equal parts, and a part is stored as the number of the nearest
entry in the codebook of its position. All components are integers, so sums and distances
are exact and a fit gives the same codebooks however Spark deals out the rows. Dot products
run as matrix products of doubles: integers are split into limbs so short that no product
reaches 2**53, and the limb products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.session import new_work_dir

#: Largest size of a component as an integer; squared distances then fit 64 bits.
LARGEST = 1 << 26
#: Labels up to which their sums are sent to all executors instead of shuffling the codes.
BROADCAST_LABELS = 500_000


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as limbs of so many bits, lowest first; the last one carries the sign."""
    limbs = []
    while len(values) and max(-int(values.min()), int(values.max())) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of two integer matrices, exact as long as the result fits 64 bits."""
    bits = (52 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest codebook entry, the first of equally near ones, and its squared distance."""
    apart = (book * book).sum(axis=1) - 2 * exact_products(part, book)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(part)), best] + (part * part).sum(axis=1)


def whole_vectors(vectors: DataFrame, scale: int = 4096) -> DataFrame:
    """``vec_id, label, whole``: vectors as integers ``floor(scale * x)``.

    Vectors that are null or hold a null or a component that is not finite are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    size = F.aggregate("whole", F.lit(0).cast("long"), lambda top, x: F.greatest(top, F.abs(x)))
    fits = F.when(size <= LARGEST, F.lit(True)).otherwise(
        F.raise_error(F.lit(f"a vector has a component over {LARGEST // scale}")).cast("boolean")
    )
    found = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", "label", scaled.alias("whole"))
    return found.where(fits)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if pc.any(pc.not_equal(pc.list_value_length(column), width)).as_py():
        raise ValueError(f"a vector has not {width} components, as others have")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def fit_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as an integer array ``parts x entries x components of a part``.

    They start as the parts of the vectors with the smallest ``vec_id`` (null last, equal
    ones by their components), and with fewer vectors they have fewer entries. In each round
    an entry moves to the mean, rounded down, of the parts nearest to it; one without parts
    stays.
    """
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(first[0].whole)
    if width % parts or len({len(r.whole) for r in first}) > 1:
        raise ValueError(f"vectors must have one length that {parts} divides")
    books = np.array([r.whole for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(books.shape[:2], dtype=np.int64)
        total = np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            cut = _matrix(batch.column(0), width).reshape(batch.num_rows, parts, -1)
            for p, book in enumerate(books):
                near, _ = nearest_entries(cut[:, p], book)
                chosen = (near == np.arange(len(book))[:, None]).astype(np.int64)
                count[p] += chosen.sum(axis=1)
                total[p] += exact_products(chosen, np.ascontiguousarray(cut[:, p].T))
        part, entry = np.nonzero(count)
        rows = [pa.array(x) for x in (part, entry, count[part, entry])]
        yield pa.RecordBatch.from_arrays([*rows, pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], names=names)

    names = ["part", "entry", "n", "total"]
    for _ in range(rounds):
        partial = whole.select("whole").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        added = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(books.shape[2])]
        books = books.copy()
        for part, entry, n, *total in partial.groupBy("part", "entry").agg(F.sum("n"), *added).collect():
            books[part, entry] = [t // n for t in total]
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: two hex digits for each part, and the squared distance to what they stand for."""
    parts, entries, size = books.shape
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _matrix(batch.column(2), parts * size).reshape(batch.num_rows, parts, size)
            found = [nearest_entries(cut[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([near for near, _ in found], axis=1).astype(np.uint8)
            error = sum(apart for _, apart in found)
            columns = [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["vec_id", "label", "code", "error"])

    kept = whole.select("vec_id", "label", "whole")
    return kept.mapInArrow(encode, kept.select("vec_id", "label").schema.add("code", "string").add("error", "long"))


def decode_vectors(code: str | Column, books: np.ndarray, scale: int = 4096) -> Column:
    """The vectors that codes stand for, as ``array<double>``; null for a null code."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        which = (None if c is None else list(bytes.fromhex(c)) for c in codes.to_pylist())
        rows = [None if w is None else (books[np.arange(len(books)), w].ravel() / scale).tolist() for w in which]
        return pa.array(rows, pa.list_(pa.float64()))

    return decode(code)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, as decimals joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Fit codebooks on all vectors and encode them.

    One row per usable vector: ``vec_id, code, error``, ``label_error`` (the errors of its
    label together; null is a label too) and ``codebooks_sha256``.
    """
    spark = vectors.sparkSession
    path = new_work_dir(spark, "vector-codes")
    whole_vectors(vectors).write.parquet(f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole")
    books = fit_codebooks(whole)
    encode_vectors(whole, books).write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, eight parts of four bits each."""
    return compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
