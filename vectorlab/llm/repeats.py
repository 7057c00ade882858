"""Find windows of a fixed length that repeat anywhere in a corpus, without a row per window.

Both operators on repeated passages share this first half. Every window of ``length``
symbols is filed under the smallest hash among its shorter grams. Neighbouring windows
mostly share that gram, so a text falls into runs of windows, cut by its content alone:
equal passages are cut alike wherever they stand. Only runs are shuffled. Runs with equal
windows are settled at once; runs that share a gram but differ somewhere are returned as
open, since part of their windows may still be equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.rolling import mix, texts, window_hashes, window_minima

#: Windows of a text that are worked on at once.
_BLOCK = 1 << 20
#: ``place`` holds the first window's start, the number of windows and a state in one integer.
_START, _WINDOWS = 24, 2
SETTLED, SINGLE, REPEATED = 0, 1, 2

RUN = "key long, context long, doc_id long, place long"


def pack_place(start: np.ndarray, windows: np.ndarray, state: np.ndarray | int) -> np.ndarray:
    return (start.astype(np.int64) << _START) | (windows.astype(np.int64) << _WINDOWS) | state


def place_start(place: np.ndarray) -> np.ndarray:
    return place >> _START


def place_windows(place: np.ndarray) -> np.ndarray:
    return (place & ((1 << _START) - 1)) >> _WINDOWS


def window_runs(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest gram: its hash, a hash of all windows, start, size."""
    whole = window_hashes(symbols, length)
    if not len(whole):
        return whole, whole, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = window_hashes(symbols, gram)
    least = window_minima(grams, length - gram + 1)
    # A run ends where the smallest gram changes, or where its first occurrence is left
    # behind in a periodic text; so no window is in a run twice.
    left = grams[: len(least) - 1] == least[:-1]
    starts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | left))
    sizes = np.diff(np.append(starts, len(least)))
    context = mix(whole[starts] ^ mix(whole[starts + sizes - 1] + sizes.astype(np.uint64)))
    return least[starts], context, starts, sizes


def _joined(name: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settled runs with those that follow one another made one, up to a block long."""
    order = np.lexsort([place, name])
    name, start, size = name[order], place_start(place[order]), place_windows(place[order])
    follows = (name[1:] == name[:-1]) & (start[1:] == start[:-1] + size[:-1]) & (start[1:] % _BLOCK != 0)
    follows &= start[1:] // _BLOCK == start[:-1] // _BLOCK
    first = np.flatnonzero(np.append(True, ~follows)[: len(name)])
    return name[first], pack_place(start[first], np.add.reduceat(size, first), SETTLED)


def _first_of_equals(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by all keys, the last first, and where the last key changes in it."""
    order = np.lexsort(keys)
    main = keys[-1][order]
    return order, np.append(True, main[1:] != main[:-1])[: len(main)]


def find_runs(documents: DataFrame, symbols: Callable, length: int, gram: int) -> DataFrame:
    """The runs of all texts. Copies within one batch are settled before the shuffle.

    Of equal runs in a batch the earliest stays open, in state ``REPEATED``; the others are
    ``SETTLED`` and take a key of their own, so a passage in very many documents does not
    meet in one task.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for name, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                own = symbols(text)
                for low in range(0, max(len(own) - length + 1, 0), _BLOCK):
                    key, context, start, size = window_runs(own[low : low + _BLOCK + length - 1], length, gram)
                    parts.append((key, context, np.full(len(key), name), pack_place(start + low, size, SINGLE)))
            if not parts:
                continue
            key, context, name, place = map(np.concatenate, zip(*parts))
            order, first = _first_of_equals([place, name, mix(key ^ mix(context))])
            key, context, name, place = key[order], context[order], name[order], place[order]
            leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            copy = (name != name[leader]) | (place != place[leader])
            state = np.where(copy, SETTLED, SINGLE)
            state[leader[copy]] = REPEATED
            place = place - SINGLE + state
            gone, gone_at = _joined(name[copy], place[copy]) if copy.any() else (name[:0], place[:0])
            own_key = mix(gone_at.view(np.uint64) ^ mix(gone.view(np.uint64)))
            columns = [
                np.append(key[~copy], own_key).view(np.int64), np.append(context[~copy], own_key).view(np.int64),
                np.append(name[~copy], gone), np.append(place[~copy], gone_at),
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "context", "doc_id", "place"])

    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(runs, RUN)


class SharedKeys:
    """Passes on rows of a sorted stream whose key occurs more than once."""

    def __init__(self) -> None:
        self.held: list[np.ndarray] | None = None
        self.last = None

    def push(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """The repeated rows known so far; ``columns`` begins with the key."""
        if self.held is not None:
            columns = [np.append(a, b) for a, b in zip(self.held, columns)]
        key = columns[0]
        if not len(key):
            return columns
        same = key[1:] == key[:-1]
        repeated = np.append(same, False) | np.append(self.last is not None and key[0] == self.last, same)
        # An unrepeated last row waits for what follows it.
        self.held = None if repeated[-1] else [c[-1:] for c in columns]
        self.last = key[-1] if repeated[-1] else None
        return [c[repeated] for c in columns]


def settle_runs(runs: DataFrame, keep_first: bool) -> DataFrame:
    """What is known of each repeated run: ``doc_id, start, windows, key, open``.

    Rows that are not open name windows to remove: those of every run that equals an
    earlier one, and without ``keep_first`` those of the earliest too. Open rows are the
    earliest of their kind and share a gram with runs of another kind.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = SharedKeys()
        lead = [np.zeros(0, np.int64)] * 4  # the earliest run equal to the last one read
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            settled = (rows[3] & 3) == SETTLED
            passed = [c[settled] for c in rows]
            rows = [np.append(a, b[~settled]) for a, b in zip(lead, rows)]
            key, context, name, place = rows
            carried = len(lead[0])
            if not len(key):
                yield _named(passed, False)
                continue
            first = np.append(True, (key[1:] != key[:-1]) | (context[1:] != context[:-1]))
            leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
            copy = (name != name[leader]) | (place_start(place) != place_start(place[leader]))
            gone = copy.copy()
            if not keep_first:
                gone[leader[copy]] = True
                gone |= (place & 3) == REPEATED
            yield _named([np.append(a, b[gone]) for a, b in zip(passed, rows)], False)
            new = first.copy()
            new[:carried] = False
            yield _named(shared.push([c[new] for c in rows]), True)
            lead = [c[leader[-1:]] for c in rows]

    order = ["key", "context", "doc_id", "place"]
    dealt = runs.repartition("key").sortWithinPartitions(*order)
    return dealt.mapInArrow(settle, "doc_id long, start long, windows int, key long, open boolean")


def _named(rows: list[np.ndarray], is_open: bool) -> pa.RecordBatch:
    key, _, name, place = rows
    columns = [name, place_start(place), place_windows(place).astype(np.int32), key, np.full(len(key), is_open)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "start", "windows", "key", "open"])


def merge_spans(starts: np.ndarray, windows: np.ndarray, length: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal spans that runs of windows cover, within ``total`` symbols."""
    order = np.argsort(starts, kind="stable")
    begins = np.minimum(starts[order], total)
    ends = np.minimum(np.maximum.accumulate(starts[order] + windows[order] + length - 1), total)
    if not len(begins):
        return begins, ends
    apart = np.flatnonzero(begins[1:] > ends[:-1])
    return begins[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]


def with_runs(documents: DataFrame, runs: DataFrame, how: str = "left") -> DataFrame:
    """Each document's ``doc_id`` and ``text`` with a list of its runs, null if it has none."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key")).alias("runs"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(listed.hint("shuffle_hash"), "doc_id", how)


def listed_runs(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, number of windows and key of each document's runs, from the column ``runs``."""
    fields = [column.values.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
    ends = column.offsets.to_numpy()
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i, known in enumerate(valid):
        yield tuple(f[ends[i] : ends[i + 1]] if known else f[:0].astype(np.int64) for f in fields)


def open_windows(documents: DataFrame, runs: DataFrame, symbols: Callable, length: int) -> DataFrame:
    """The single windows of open runs, as runs of one window for ``settle_runs``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for name, text, (start, size, gram) in zip(names, texts(batch.column(1)), listed_runs(batch.column(2))):
                own = symbols(text)
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                known = at <= len(own) - length
                at, gram = at[known], np.repeat(gram, size)[known]
                whole = window_hashes(own, length)[at].view(np.int64) if len(at) else at
                columns = [whole, gram, np.full(len(at), name), pack_place(at, np.ones_like(at), SINGLE)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["key", "context", "doc_id", "place"])

    return with_runs(documents, runs, "inner").mapInArrow(windows, RUN)
