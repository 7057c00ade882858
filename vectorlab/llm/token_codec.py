"""Encode text to byte-level BPE ids and decode ids to the exact bytes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.llm.subwords import (
    definition_from_ranks,
    read_ranks,
    token_bytes,
    worker_encoder,
)


def encode(text: str | Column, definition: str) -> Column:
    """The token ids of a text column as ``array<int>``.

    ``definition`` is the text of a tokenizers definition (see
    ``subwords.definition_from_ranks``). Null and empty texts give an empty array;
    names of special tokens inside a text are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(definition)
        for batch in batches:
            found = [(np.zeros(0, np.int32), np.zeros(1, np.int64)), *encoder.encode(batch)]
            ends = np.cumsum(np.concatenate([sizes for _, sizes in found]))
            values = pa.array(np.concatenate([ids for ids, _ in found]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(text)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """The token ids of every row: ``doc_id, n_tokens, ids``.

    The same ids as ``encode``, handed on for a few texts at a time, so that no task holds those
    of a whole Arrow batch.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        for batch in batches:
            done = 0
            for ids, sizes in encoder.encode(batch.column(1)):
                ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                columns = [batch.column(0).slice(done, len(sizes)), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(ids))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids"])
                done += len(sizes)

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encoded, rows.select("doc_id").schema.add("n_tokens", "long").add("ids", T.ArrayType(T.IntegerType())))


def decode(ids: str | Column, definition: str) -> Column:
    """The bytes that an ``array<int>`` of token ids stands for.

    The result is binary since a token may hold part of a character; the bytes of a
    whole encoded text are its UTF-8 form again. A null array gives empty bytes.
    """

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(definition)
        for batch in batches:
            values = batch.flatten().to_numpy()
            ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            whole = [b"".join(map(table.__getitem__, part.tolist())) for part in np.split(values, ends)[:-1]]
            yield pa.array(whole, pa.binary())

    return raw(ids)


def character_spans(text: str, ids: list[int], table: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of each token in characters of the text.

    Tokens that share the bytes of one character all cover that character.
    """
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of every byte
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    starts = [0, *ends[:-1]]
    return [(int(character[a]), int(character[b - 1]) + 1) for a, b in zip(starts, ends)]


def with_offsets(text: str | Column, definition: str) -> Column:
    """Token ids with the characters that each covers: ``array<struct<id, start, stop>>``."""

    @F.arrow_udf("array<struct<id:int,start:int,stop:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, table = worker_encoder(definition), token_bytes(definition)
        kind = pa.list_(pa.struct([("id", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            rows = []
            texts = iter(batch.to_pylist())
            each = (part for ids, sizes in encoder.encode(batch) for part in np.split(ids, np.cumsum(sizes)[:-1]))
            for ids, text in zip(map(np.ndarray.tolist, each), texts):
                rows.append(
                    [
                        {"id": i, "start": a, "stop": b}
                        for i, (a, b) in zip(ids, character_spans(text or "", ids, table))
                    ]
                )
            yield pa.array(rows, kind)

    return spans(text)


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every text, decode its ids, and return both in digest form.

    One row per input row: ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256``. A null text counts as empty; repeated rows
    and other columns have no effect on a row's result.
    """
    encoded = documents.select("doc_id", encode("text", definition).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids", definition), 256).alias("decoded_sha256"),
    )


def rank_definition(folder: str | None = None) -> str:
    """The definition for ``byte_bpe_50k.tiktoken`` in a folder, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return definition_from_ranks(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and proof that they decode to its text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip(documents, rank_definition())
