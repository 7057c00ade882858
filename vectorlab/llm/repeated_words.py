"""Remove passages that occurred earlier, over a sparse de Bruijn graph of word k-mers.

The graph's edges are k-mers of words; of the k-mers in each window only the one with the
smallest hash is an edge, so equal passages yield equal edges. Where all occurrences of an
edge go on alike on both sides, the path does not branch: it is compacted to one record and
decided as a whole by its earliest source coordinates. Only at branching edges are windows
compared one by one. Both comparisons are joins by key over all documents.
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
from vectorlab.llm.rolling import texts, word_bounds, word_hashes

#: Words in an edge, as a share of the words in a window.
EDGE_SHARE = 0.5


def _symbols(text: np.ndarray) -> np.ndarray:
    return word_hashes(text, *word_bounds(text))


def drop_repeated_words(documents: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word in a window of ``length`` words that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. Returns
    ``doc_id, n_words, n_removed, text``, one row per input row, with the kept words joined
    by one space; null and empty texts have no words. Rows without a ``doc_id`` are returned
    whole and compared with nothing. Rows that share a ``doc_id`` are taken for one document
    and cut alike.
    """
    runs = settle_runs(find_runs(documents, _symbols, length, max(1, int(length * EDGE_SHARE))), True).checkpoint()
    branching = open_windows(documents, runs.where("open"), _symbols, length)
    removed = runs.where("not open").unionByName(settle_runs(branching, True).where("not open"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, (start, size, _) in zip(texts(batch.column(1)), listed_runs(batch.column(2))):
                words = text.tobytes().split()
                left, done = [], 0
                for a, b in zip(*merge_spans(start, size, length, len(words))):
                    left += words[done:a]
                    done = b
                left += words[done:]
                total.append(len(words))
                gone.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            columns = [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return with_runs(documents, removed).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 20 words seen earlier."""
    cut = drop_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
