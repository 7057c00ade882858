"""Remove byte strings that occur more than once, by prefix-free parsing.

Rolling-hash triggers cut all texts into phrases, equal strings at equal places. A phrase
with the bytes that the parse continues with is a dictionary entry; equal entries, however
often they occur, are settled once by their count. Only entries that share a trigger but
differ somewhere are sorted by their suffixes: in that order, equal strings of the wanted
length are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.llm.repeats import (
    find_runs,
    listed_runs,
    merge_spans,
    open_windows,
    settle_runs,
    with_runs,
)
from vectorlab.llm.rolling import byte_symbols, texts

#: Bytes hashed for a trigger, as a share of the wanted length.
TRIGGER_SHARE = 0.5
#: Entries of one trigger whose suffixes are sorted in memory. More are compared by hash,
#: spread over all tasks.
SORTED_ENTRIES = 5_000


def repeated_suffixes(entries: list[bytes], length: int) -> list[tuple[int, int]]:
    """Entry and offset of every string of ``length`` bytes that occurs more than once.

    The suffixes of all entries are sorted by their first ``length`` bytes.
    """
    places = [(i, at) for i, entry in enumerate(entries) for at in range(len(entry) - length + 1)]
    strings = [entries[i][at : at + length] for i, at in places]
    order = sorted(range(len(places)), key=strings.__getitem__)
    found = set()
    for a, b in zip(order, order[1:]):
        if strings[a] == strings[b]:
            found |= {a, b}
    return [places[i] for i in sorted(found)]


def _dictionary(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The dictionary entries of open runs: trigger, place and bytes."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, name, start, text[start : start + size + length - 1].tobytes())
                for name, text, own in zip(batch.column(0).to_pylist(), texts(batch.column(1)), listed_runs(batch.column(2)))
                for start, size, key in zip(*(x.tolist() for x in own))
            ]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "doc_id", "start", "entry"]
            )

    return with_runs(documents, runs, "inner").mapInArrow(entries, "key long, doc_id long, start long, entry binary")


def _sort_suffixes(dictionary: DataFrame, length: int) -> DataFrame:
    """Strings that occur more than once among the entries of one trigger, as runs of one."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare() -> pa.RecordBatch:
            found = repeated_suffixes([row[3] for row in group], length)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([group[i][1] for i, _ in found], pa.int64()),
                    pa.array([group[i][2] + at for i, at in found], pa.int64()),
                    pa.array([1] * len(found), pa.int32()),
                    pa.array([group[i][0] for i, _ in found], pa.int64()),
                ],
                names=["doc_id", "start", "windows", "key"],
            )

        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    yield compare()
                    group = []
                group.append(row)
        if group:
            yield compare()

    together = dictionary.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(repeated, "doc_id long, start long, windows int, key long")


def drop_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input row; ``kept`` is
    binary since a cut can fall inside a character. Null and empty texts have no bytes. Rows
    without a ``doc_id`` are returned whole and compared with nothing. Rows that share a
    ``doc_id`` are taken for one document and cut alike.
    """
    runs = settle_runs(find_runs(documents, byte_symbols, length, max(1, int(length * TRIGGER_SHARE))), False).checkpoint()
    unsettled = runs.where("open").drop("open")
    busy = unsettled.groupBy("key").count().where(F.col("count") > SORTED_ENTRIES).select("key").checkpoint()
    few = unsettled.join(busy, "key", "left_anti")
    removed = runs.where("not open").drop("open").unionByName(_sort_suffixes(_dictionary(documents, few, length), length))
    if not busy.isEmpty():
        many = open_windows(documents, unsettled.join(busy, "key", "left_semi"), byte_symbols, length)
        removed = removed.unionByName(settle_runs(many, False).where("not open").drop("open"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, (start, size, _) in zip(texts(batch.column(1)), listed_runs(batch.column(2))):
                begins, ends = merge_spans(start, size, length, len(text))
                kept = b"".join(text[a:b].tobytes() for a, b in zip(np.append(0, ends), np.append(begins, len(text))))
                rows.append((len(text), len(text) - len(kept), len(begins), kept))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_runs(documents, removed).mapInArrow(cut, schema)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that repeat anywhere."""
    cut = drop_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
