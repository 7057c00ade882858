"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass, and
a text's is the product over its words. The piece probabilities are fitted by
expectation-maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.llm.rolling import texts, word_bounds, word_hashes

#: Documents of each language that the piece probabilities are fitted on, in expectation.
TRAINING_DOCUMENTS = 400
ITERATIONS = 4
#: Probabilities within a word are scaled up after so many bytes, so that none underflows.
RESCALE_BYTES = 16
#: Bytes of text that are scored at once; arrays over them take some fifty times as much memory.
_GROUP_BYTES = 2 << 20
#: Bytes of distinct words whose segmentations are held at once; longer words are held whole.
_BLOCK_BYTES = 1 << 15


def piece_vocabulary(model_file: str) -> list[bytes]:
    """Lower-case pieces of a SentencePiece file, and every single byte.

    A piece that begins a word begins with a space. Runs of spaces, which no word has, are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    written = (model.id_to_piece(i) for i in range(model.vocab_size()) if not model.is_control(i))
    pieces = {p.replace("▁", " ").lower().encode() for p in written}
    single = {bytes([b]) for b in range(256)}
    return sorted(p for p in pieces | single if p and b" " not in p[1:])


def piece_tables(pieces: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, the beginnings of pieces and which piece each of them is, or -1.

    A beginning is told by the place of its own beginning in the table before, times 256,
    plus its last byte; so tables are sorted, and pieces may be of any length.
    """
    numbers = {piece: i for i, piece in enumerate(pieces)}
    tables, before = [], {b"": 0}
    for size in range(1, max(map(len, pieces)) + 1):
        begun = sorted({p[:size] for p in pieces if len(p) >= size})
        keys = np.array([before[p[:-1]] << 8 | p[-1] for p in begun], np.int32)
        tables.append((keys, np.array([numbers.get(p, -1) for p in begun], np.int32)))
        before = {p: i for i, p in enumerate(begun)}
    return tables


class Lattice(NamedTuple):
    """All ways to cut words into pieces, as steps between places in their joined text.

    Places that no piece spans cut the text into parts, whose segmentations are independent.
    Steps are sorted by how far from the start of its part they begin; ``bounds`` separates
    the distances.
    """

    cuts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray


def build_lattice(text: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> Lattice:
    """The lattice of words that are joined with a space before each."""
    padded = np.append(text, np.full(len(tables), 0x20, np.uint8))
    at, known = np.arange(len(text), dtype=np.int32), np.zeros(len(text), np.int32)
    found = []
    for size, (keys, numbers) in enumerate(tables, start=1):
        packed = known << 8 | padded[at + (size - 1)]
        known = np.minimum(np.searchsorted(keys, packed), len(keys) - 1).astype(np.int32)
        begun = keys[known] == packed
        at, known = at[begun], known[begun]
        whole = numbers[known] >= 0
        found.append((at[whole], at[whole] + np.int32(size), numbers[known[whole]]))
    begins, ends, pieces = (np.concatenate(x) for x in zip(*found))
    size = len(text) + 1
    spanned = np.cumsum(np.bincount(begins + 1, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size]
    cuts = np.flatnonzero(spanned == 0)
    distance = begins - cuts[np.cumsum(spanned == 0)[begins] - 1]
    # Small integers are sorted much faster.
    order = np.argsort(distance.astype(np.min_scalar_type(distance.max())), kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(distance)))
    return Lattice(cuts, begins[order], ends[order], pieces[order], bounds)


def forward(lattice: Lattice, chance: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place, the summed probability of all ways to it from the start of its part.

    ``chance`` has a row for each piece, at most ``reach`` bytes long, and a column for each
    language. The result is a factor and the logarithm of another.
    """
    cuts, begins, ends, pieces, bounds = lattice
    total = np.zeros((cuts[-1] + 1, chance.shape[1]))
    scale = np.zeros_like(total)
    for distance, (low, high) in enumerate(pairwise(bounds)):
        came = chance[pieces[low:high]]
        if distance:
            if distance % RESCALE_BYTES == 0:
                here = np.unique(begins[low:high])
                stop = cuts[np.searchsorted(cuts, here)]
                near = np.minimum(here[:, None] + np.arange(reach + RESCALE_BYTES), stop[:, None])
                peak = np.maximum(total[near].max(axis=1), 1e-300)
                total[near] = total[near] / peak[:, None]
                scale[near] = (scale[here] + np.log(peak))[:, None]
            came = came * total[begins[low:high]]
        # Steps of one distance end at different places.
        total[ends[low:high]] += came
    return total, scale


def word_scores(text: np.ndarray, starts: np.ndarray, tables: list, chance: np.ndarray) -> np.ndarray:
    """Log probability of each word, by language; words are joined with a space before each.

    Words are scored some at a time, so that what is known of them stays in the processor's cache.
    """
    scores = []
    firsts = np.unique(np.searchsorted(starts, np.arange(0, len(text), _BLOCK_BYTES)))
    for first, last in pairwise([*firsts[firsts < len(starts)], len(starts)]):
        low, high = starts[first], starts[last] if last < len(starts) else len(text)
        lattice = build_lattice(text[low:high], tables)
        total, scale = forward(lattice, chance, len(tables))
        stops = lattice.cuts[1:]
        logs = np.log(np.maximum(total[stops], 1e-300)) + scale[stops]
        scores.append(np.add.reduceat(logs, np.searchsorted(lattice.cuts, starts[first:last] - low), axis=0))
    return np.concatenate(scores)


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation-maximisation."""
    tables = piece_tables(pieces)
    lattice = build_lattice(np.frombuffer(b"".join(b" " + w for w in words), np.uint8), tables)
    cuts, begins, ends, numbers, bounds = lattice
    word_starts = np.cumsum([0] + [len(w) + 1 for w in words])
    weight = np.asarray(counts, float)[np.searchsorted(word_starts, cuts[1:]) - 1]
    chance = np.full(len(pieces), 1 / len(pieces))
    for _ in range(ITERATIONS):
        total, scale = forward(lattice, chance[:, None], len(tables))
        logs = np.log(np.maximum(total[:, 0], 1e-300)) + scale[:, 0]
        into = logs[ends]
        logs[cuts] = 0
        # How often each step is taken: its share of all ways into its end, times the visits there.
        taken = np.exp(logs[begins] + np.log(chance[numbers]) - into)
        visits = np.zeros(len(logs))
        visits[cuts[1:]] = weight
        for distance in range(len(bounds) - 2, -1, -1):
            step = slice(bounds[distance], bounds[distance + 1])
            taken[step] *= visits[ends[step]]
            if distance:
                np.add.at(visits, begins[step], taken[step])
        expected = 0.05 + np.bincount(numbers, taken, len(pieces))
        chance = expected / expected.sum()
    return chance


def fit_languages(labelled: DataFrame, pieces: list[bytes]) -> dict[str, np.ndarray]:
    """Piece probabilities of each value of ``lang``, from ``text`` and ``lang`` alone.

    About ``TRAINING_DOCUMENTS`` documents of each language are used, chosen by a hash of
    their text. Each language is fitted in its own task.
    """
    usable = labelled.where("lang is not null and text is not null")
    usable = usable.select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = usable.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n") < TRAINING_DOCUMENTS * 1_000_000
    )
    word = F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")
    words = chosen.select("lang", word).where("word <> ''").groupBy("lang", "word").count()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("word")
        found = fit_pieces([w.encode() for w in group["word"]], group["count"].to_numpy(), pieces)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chance": [found]})

    rows = words.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>").collect()
    return {row.lang: np.array(row.chance) for row in sorted(rows, key=lambda r: r.lang)}


def has_letter(text: str | Column) -> Column:
    """Whether a text has a letter, without which it is in no language; false for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(text: str | Column, model: dict[str, np.ndarray], pieces: list[bytes]) -> Column:
    """``struct<lang_pred string, score double>`` for each whole text.

    The score is the language's share of the probability of all languages. A text that
    is null or has no letter gets ``und`` and 0, as does every text when no language was
    learned. Of equally likely languages, the first by name is given.
    """
    text = F.col(text) if isinstance(text, str) else text
    languages = sorted(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = piece_tables(pieces)
        chance = np.ascontiguousarray(np.array([model[x] for x in languages]).T)

        def totals(group: list[np.ndarray]) -> np.ndarray:
            """Log probability of each text, by language; each distinct word is scored once."""
            starts, ends, keys, per_text, base = [], [], [], [], 0
            for text in group:
                a, b = word_bounds(text)
                keys.append(word_hashes(text, a, b))
                starts.append(a + base)
                ends.append(b + base)
                per_text.append(len(a))
                base += len(text)
            _, first, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            if not len(first):
                return np.zeros((len(group), len(languages)))
            # The distinct words, joined with a space before each.
            sizes = np.concatenate(ends)[first] - np.concatenate(starts)[first] + 1
            places = np.cumsum(sizes) - sizes
            source = np.arange(sizes.sum()) + np.repeat(np.concatenate(starts)[first] - 1 - places, sizes)
            joined = np.concatenate(group)[source]
            joined[places] = 0x20
            logs = word_scores(joined, places, tables, chance)
            which = np.repeat(np.arange(len(group)), per_text)
            return np.stack([np.bincount(which, x[back], len(group)) for x in logs.T], axis=1)

        for batch in batches:
            results, group, held = [], [], 0
            for text in texts(batch):
                group.append(text)
                held += len(text)
                if held >= _GROUP_BYTES:
                    results.append(totals(group))
                    group, held = [], 0
            results.append(totals(group) if group else np.zeros((0, len(languages))))
            score = np.concatenate(results)
            share = np.exp(score - score.max(axis=1, keepdims=True))
            best = score.argmax(axis=1)
            yield pa.StructArray.from_arrays(
                [
                    pa.array([languages[i] for i in best], pa.string()),
                    pa.array(1 / share.sum(axis=1), pa.float64()),
                ],
                names=["lang_pred", "score"],
            )

    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown
    return F.when(has_letter(text), judge(F.lower(text))).otherwise(unknown)


def held_out() -> Column:
    """Documents that no language is learned from: one in three, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def with_language(documents: DataFrame, labelled: DataFrame | None = None, model_file: str | None = None) -> DataFrame:
    """The documents with ``held_out``, ``lang_pred`` and ``score``, in place of columns of these names.

    Languages are learned from the rows of ``labelled`` (by default the documents) that
    are not held out. ``model_file`` is a SentencePiece file, by default
    ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    pieces = piece_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    source = documents if labelled is None else labelled
    model = fit_languages(source.where(~held_out()), pieces)
    judged = documents.withColumn("held_out", held_out())
    judged = judged.withColumn("_judged", predict_language("text", model, pieces))
    return judged.withColumns({"lang_pred": F.col("_judged.lang_pred"), "score": F.col("_judged.score")}).drop("_judged")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return with_language(documents).select("doc_id", "held_out", "lang_pred", "score")
