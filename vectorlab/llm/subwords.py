"""Byte-level BPE with the tokenizers library, one encoder per Python worker.

Files of merges or ranks are read where the job is started and travel with the
task, so executors need no copy of them. Text repeats most of its words, and no token of
these vocabularies spans the end of a word; each distinct word is therefore encoded once
and its ids kept, in a few arrays: as Python objects they would take ten times the memory.
"""

from __future__ import annotations

import base64
import json
import os
import sys
from collections.abc import Iterator
from types import ModuleType
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vectorlab.llm.rolling import texts

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: How the rank files' vocabulary cuts text before byte pairs are merged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Words after which an encoder forgets those that it has not met since the last time.
MAX_KNOWN_WORDS = 100_000
#: New words that are encoded at once; the library needs some hundred bytes for each token.
_LEARNED_AT_ONCE = 5_000
#: Longer words are encoded each time they occur.
MAX_KNOWN_BYTES = 64
#: Bytes of text that are cut into words at once.
_GROUP_BYTES = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 text, space, number)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that merge into a token when all earlier merges are done."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = min(range(len(joined)), key=joined.__getitem__)
        if joined[at] >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def definition_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A definition for the tokenizers library that encodes as the ranks say."""
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    letters = byte_characters()
    spell = lambda token: "".join(letters[b] for b in token)
    order = sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__)
    merges = [(spell(m[0]), spell(m[1])) for t in order if (m := _last_merge(t, ranks))]
    model = models.BPE({spell(t): i for t, i in ranks.items()}, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each id: the byte table read backwards. Unused ids are empty."""
    back = {c: b for b, c in enumerate(byte_characters())}
    parsed = json.loads(definition)
    vocabulary = parsed["model"]["vocab"]
    special = {x["id"]: x["content"].encode() for x in parsed.get("added_tokens") or []}
    table = [b""] * (max([*vocabulary.values(), *special]) + 1)
    for token, number in vocabulary.items():
        table[number] = special.get(number) or bytes(back[c] for c in token)
    return table


def token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """The number of bytes of each id, as ``token_bytes`` has them, but read from the tokenizer.

    Workers keep an encoder each, and the parsed definition would take more memory than the vocabulary.
    """
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    special = {number: x.content for number, x in tokenizer.get_added_tokens_decoder().items()}
    sizes = np.zeros(max([*vocabulary.values(), *special]) + 1, np.int64)
    for token, number in vocabulary.items():
        # Each character of other tokens stands for a byte.
        sizes[number] = len(special[number].encode()) if number in special else len(token)
    return sizes


# What a byte says about its character: surely no white space, and surely a letter or digit.
# Some characters of two or three bytes are white space, so their first bytes leave it open.
_SOLID = np.array([b > 0x20 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
_ALNUM = np.array([b < 0x80 and chr(b).isalnum() or 0xC3 <= b <= 0xC9 or b in (0xD0, 0xD1) for b in range(256)])
_NOT_LETTERS = (0x97C3, 0xB7C3)  # the signs for times and divided by, as little-endian pairs


def word_starts(text: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut so that no token spans a cut: mostly before each word.

    Cuts lie before a space, line end, stop or comma, and after a single line end.
    """
    solid, alnum = _SOLID[text], _ALNUM[text]
    if len(text) and text.max() >= 0x80:
        # Later bytes of a character are what its first byte, the nearest one before them, is.
        later = (text & 0xC0) == 0x80
        for step in (3, 2, 1):
            at = np.flatnonzero(later[step:] & (text[:-step] >= 0xC0)) + step
            solid[at], alnum[at] = solid[at - step], alnum[at - step]
        pairs = text[:-1].astype(np.uint16) | text[1:].astype(np.uint16) << 8
        for sign in _NOT_LETTERS:
            alnum[np.flatnonzero(pairs == sign) + 1] = False
    newline = text == 0x0A
    cut = np.zeros(len(text), dtype=bool)
    cut[1:] = ((text[1:] == 0x20) | newline[1:]) & solid[:-1]
    cut[1:] |= ((text[1:] == 0x2C) | (text[1:] == 0x2E)) & alnum[:-1]
    cut[2:] |= newline[1:-1] & solid[2:] & solid[:-2]
    cut[:1] = True
    return cut


class WordEncoder:
    """Encodes many texts at once, each distinct word once for as long as it is known."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # The known words, how many ids each has, all their ids, and which were met lately.
        self.known = pa.array([], pa.large_binary())
        self.counts, self.ids, self.met = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
        self.sizes = token_sizes(self.tokenizer)

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a string column, for some texts at a time: all ids, and how many each text has.

        A null text counts as empty.
        """
        group, held = [], 0
        for text in texts(column):
            group.append(text)
            held += len(text)
            if held >= _GROUP_BYTES:
                yield self._encode(group)
                group, held = [], 0
        if group:
            yield self._encode(group)

    def _encode(self, group: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        text = np.concatenate(group)
        first = np.cumsum([0, *map(len, group)])
        if not len(text):
            return np.zeros(0, np.int32), np.zeros(len(group), np.int64)
        cut = word_starts(text)
        cut[first[first < len(text)]] = True
        starts = np.flatnonzero(cut)
        offsets = pa.py_buffer(np.append(starts, len(text)))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(text)])
        words = words.dictionary_encode()
        ids, starts_of, sizes = self._ids(words.dictionary)
        # Each word's ids, one after another.
        which = words.indices.to_numpy()
        count = sizes[which]
        ends = np.cumsum(count)
        shift = starts_of[which] - (ends - count)
        total = np.append(0, ends)[np.searchsorted(starts, first)]
        return ids[np.repeat(shift, count) + np.arange(ends[-1])], np.diff(total)

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and for each of these distinct words where its ids begin there and how many it has."""
        place = pc.index_in(words, value_set=self.known)
        new = words.filter(place.is_null())
        counts, ids = [self.counts], [self.ids]
        for start in range(0, len(new), _LEARNED_AT_ONCE):
            some = self._learn([w.decode() for w in new.slice(start, _LEARNED_AT_ONCE).to_pylist()])
            counts.append(np.fromiter(map(len, some), np.int64, len(some)) // 4)
            ids.append(np.frombuffer(b"".join(some), np.int32))
        at = place.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.counts, self.ids = np.concatenate(counts), np.concatenate(ids)
        self.met = np.append(self.met, np.zeros(len(new), bool))
        self.met[at] = True
        found = self.ids, (np.cumsum(self.counts) - self.counts)[at], self.counts[at]
        self._forget()
        return found

    def _forget(self) -> None:
        """Drop long words and, once enough words were met, all others."""
        kept = pc.binary_length(self.known).to_numpy() <= MAX_KNOWN_BYTES
        full = np.count_nonzero(self.met) > MAX_KNOWN_WORDS
        if full:
            kept &= self.met
        if not kept.all():
            self.known, self.ids = self.known.filter(pa.array(kept)), self.ids[np.repeat(kept, self.counts)]
            self.counts, self.met = self.counts[kept], self.met[kept]
        if full:
            self.met[:] = False

    def _learn(self, words: list[str]) -> list[bytes]:
        """The ids of new words; those that no token can join are encoded as one text."""
        joined = [len(w) > 1 and w[0] == " " and w[1].isalnum() and w[-1].isalnum() for w in words]
        apart = [w for w, j in zip(words, joined) if j]
        others = [w for w, j in zip(words, joined) if not j]
        encode = lambda rows: self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)
        separate = iter([np.array(e.ids, np.int32).tobytes() for e in encode(others)])
        if apart:
            ids = np.array(encode(["".join(apart)])[0].ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in apart])) + 1
            raw, ends = ids.tobytes(), [0, *(ends * 4).tolist()]
            together = iter([raw[a:b] for a, b in zip(ends, ends[1:])])
        return [next(together if j else separate) for j in joined]


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder, which still knows the words of the tasks before.

    Functions reach a worker anew with every task, and so would a variable of this module;
    what hangs on a module that the worker has by itself stays.
    """
    kept = sys.modules.setdefault("vectorlab_worker", ModuleType("vectorlab_worker")).__dict__
    if kept.get("definition") != definition:
        kept.update(definition=definition, encoder=WordEncoder(definition))
    return kept["encoder"]
