"""Token codec and files, languages, personal data, benchmark questions and url rules."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from vectorlab.llm import (
    decontamination,
    language,
    personal_data,
    subwords,
    token_codec,
    token_files,
    url_rules,
)


@pytest.fixture(scope="module")
def texts():
    """Made-up strings that mix letters, marks, numbers, stops and white space."""
    rng = random.Random(2)
    parts = [*" .,\n\t'-_a1é²٣b×÷", "  ", "中", "́", "'s", " the", "don't", " it", "\r\n", "<|endoftext|>", "😀"]
    parts += ["\n\n", " \n", "\xa0", "\u2003", "\u3000", "\x85", "\x1c", "é", "ж", "ğ.", "é,"]
    return ["", " ", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)), "long word. " * 150_000]


def test_codec_equals_tiktoken_and_decodes(spark, texts):
    ranks = subwords.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    same = tiktoken.Encoding("same", pat_str=subwords.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    definition = token_codec.rank_definition()
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    encoded = rows.select("doc_id", token_codec.encode("text", definition).alias("ids"))
    found = {r.doc_id: r for r in encoded.select("*", token_codec.decode("ids", definition).alias("raw")).collect()}
    assert found[-1].ids == []
    for i, text in enumerate(texts):
        assert found[i].ids == same.encode_ordinary(text)
        assert bytes(found[i].raw) == text.encode()


def test_known_words_take_little_memory():
    encoder = subwords.WordEncoder(token_codec.rank_definition())
    column = pa.array([f"made{i}up word{i}" for i in range(40_000)])
    tracemalloc.start()
    for _ in encoder.encode(column):
        pass
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 4_000_000


def test_forgotten_words_are_encoded_again(texts, monkeypatch):
    definition = token_codec.rank_definition()
    column = pa.array(texts[:2000])
    once = np.concatenate([ids for ids, _ in subwords.WordEncoder(definition).encode(column)])
    monkeypatch.setattr(subwords, "MAX_KNOWN_WORDS", 50)
    monkeypatch.setattr(subwords, "_GROUP_BYTES", 500)
    encoder = subwords.WordEncoder(definition)
    for _ in range(2):
        assert np.array_equal(np.concatenate([ids for ids, _ in encoder.encode(column)]), once)
    assert len(encoder.known) < 1000


def test_offsets_cover_split_characters():
    table = [b"a", "é".encode()[:1], "é".encode()[1:], b"b"]
    assert token_codec.character_spans("aéb", [0, 1, 2, 3], table) == [(0, 1), (1, 2), (1, 2), (2, 3)]


def test_token_files_hold_what_the_library_encodes(spark, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = [(3 * i, text) for i, text in enumerate(texts)] + [(7, None), (9, "a second row with this id"), (None, "no id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    token_files.write_token_files(documents, f"{tmp_path}/ids", definition, end_id=50_256)
    found = token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    assert [r.doc_id for r in found] == [i for i, _ in ordered]
    start = 0
    for row, (_, text) in zip(found, ordered):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 50_256]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    token_files.write_token_files(documents.limit(0), f"{tmp_path}/none", definition)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("sizes", [[1], [5, 1, 1, 900], [1] * 700, list(range(1, 600))])
def test_boundaries(sizes):
    ends = np.cumsum(sizes)
    read = token_files.Boundaries(token_files.pack_boundaries(ends))
    assert [read.select(i) for i in range(len(ends))] == ends.tolist()
    assert read.ends().tolist() == ends.tolist()


def test_personal_data_as_written():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {
            "email": True,
            "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits or "1"),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("1234567890a.@+- (.@1", k=rng.randint(0, 40)))
        expected = [(m.start(), k, m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert sorted((a, k, b) for a, b, k in personal_data.plain_spans(text)) == sorted(expected)


@pytest.mark.parametrize(
    "text, hidden",
    [  # made-up addresses and numbers
        ("mail joe dot doe at mail dot example dot com now", "joe dot doe at mail dot example dot com"),
        ("to joe [at] example [dot] com", "joe [at] example [dot] com"),
        ("see joе@example.com", "joе@example.com"),
        ("call plus one two one two five five five oh one two three", "plus one two one two five five five oh one two three"),
        ("escriba a nombre (arroba) dominio.es hoy", "nombre (arroba) dominio.es"),
        ("write to joe ( at ) example.com now", "joe ( at ) example.com"),
        ("ask anna [at] firma [dot] cz today", "anna [at] firma [dot] cz"),
        ("ask anna at firma dot cz today", "anna at firma dot cz"),
        ("joe [at] example.com point me there", "joe [at] example.com"),
        ("host 192[.]168[.]1[.]10 is down", "192[.]168[.]1[.]10"),
        ("host 192 dot 168 dot 1 dot 10 is down", "192 dot 168 dot 1 dot 10"),
        ("host one nine two dot one six eight dot one dot one zero is down", "one nine two dot one six eight dot one dot one zero"),
        ("use eight dot eight dot eight dot eight now", "eight dot eight dot eight dot eight"),
        ("call +1 five five five 123 4567 now", "+1 five five five 123 4567"),
        ("call +1 (five five five) 123 four five six seven now", "+1 (five five five) 123 four five six seven"),
        ("one of 2 point 5 or 300 dot 1 dot 1 dot 1", None),
        ("meet at noon dot the i", None),
        ("look at example.com, 3 @ 4.50", None),
    ],
)
def test_disguised_personal_data(text, hidden):
    assert [text[a:b] for a, b, _, plain in personal_data.all_spans(text) if not plain] == ([hidden] if hidden else [])


@pytest.mark.parametrize("word", ["fıve", "FİVE", "five"])
def test_other_forms_of_letters_in_spelled_numbers(word):
    text = f"tel {word} ſix five one two three four five"  # a made-up number
    assert [text[a:b] for a, b, *_ in personal_data.disguised_spans(text)] == []
    text = f"tel plus {word} ſix five one two three four five six"
    assert [text[a:b] for a, b, *_ in personal_data.disguised_spans(text)] == [text[4:]]


@given(st.lists(st.sampled_from([*"fıveſİK@.+ [(", "six", " one", " dot ", " at ", "plus ", "1"]) | st.characters(), max_size=40))
def test_personal_data_in_any_text(parts):
    text = "".join(parts)
    for start, stop, *_ in personal_data.all_spans(text):
        assert 0 <= start < stop <= len(text)


def test_language_of_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    judged = language.with_language(documents).where("held_out").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
    odd = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "12 !", "en")], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.with_language(odd, documents).collect()} == {"und"}
    assert {r.lang_pred for r in language.with_language(odd.limit(1)).collect()} == {"und"}


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark, sf001):
    rows = [(1, "Plain words.", None), (2, "Ещё слова", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, sf001)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_pipeline_runs_to_token_ids(spark, sf001, tmp_path):
    asked = "Tom has 3 apples and gives 2 apples to Joe. How many apples does Tom have after 3 days?"
    words = [f"word{i}" for i in range(60)]
    rows = [
        (1, " ".join(words), "en", 1), (2, "  ".join(words), "en", 1), (3, " ".join([*words[:58], "x"]), None, 1),
        (4, "So. " + asked, "en", 1), (5, "12 !", "en", 1), (6, None, None, 1), (7, "Quite another text.", None, 1),
    ]
    columns = "doc_id long, text string, lang string, keep_id int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {1, 7}
    ranks = subwords.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    same = tiktoken.Encoding("same", pat_str=subwords.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert found[7] == same.encode_ordinary("Quite another text.")


def test_changed_questions_are_found(spark):
    asked = "Tom has 3 apples and gives 2 apples to Joe. How many apples does Tom have after 3 days?"
    rows = [
        (1, "So. " + asked), (2, asked.lower()), (None, asked), (4, None), (5, ""),
        (3, "Anna has 7 apples and gives 4 apples to Ben. How many apples does Anna have after 7 days?"),
        (6, "Tom has a garden with apples and Joe gives him advice about the trees every few days."),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (1, asked), (2, None), (3, "Too short")], "item_id long, text string")
    found = decontamination.find_questions(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 1)}
    left = decontamination.drop_questions(documents, benchmark)
    assert {r.doc_id for r in left.collect()} == {None, 4, 5, 6}


def test_what_is_sent_to_all_executors_does_not_grow_with_the_documents(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(decontamination, "_sized", lambda side: sent.append(side.count()) or side)
    asked = "Tom has 3 apples and gives 2 apples to Joe. How many apples does Tom have after 3 days?"
    documents = spark.createDataFrame([(i, f"So. {asked}") for i in range(300)], "doc_id long, text string")
    found = decontamination.find_questions(documents, spark.createDataFrame([(1, asked)], "item_id long, text string"))
    assert found.count() == 300
    assert max(sent) < 50


def test_short_questions_are_found_inside_texts(spark):
    asked = ["What is the capital of France?", "¿Cuál es la capital de Francia?", '"Who wrote the first long novel?"']
    rows = [(i, f"Some words before. {text} And some words after it.") for i, text in enumerate(asked)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = decontamination.find_questions(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(i, i, 1.0) for i in range(len(asked))}


def test_long_passages_of_questions_are_found(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    words[14:18] = ["Tom", "Joe", "Ann", "Ben"]
    rows = [
        (1, " ".join(["before", *words[7:52], "after"])),
        (2, " ".join(w for i in range(0, 59, 10) for w in [*words[i : i + 9], "other"])),
        (3, " ".join(["before", *words[:8], "after"])),
        (4, " ".join(["before", *words[7:52], "after"]).replace("Tom Joe Ann Ben", "tom joe ann ben")),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = decontamination.find_questions(documents, benchmark).collect()
    assert {(r.doc_id, r.n_windows, r.n_found) for r in found} == {(1, 55, 39), (4, 55, 41)}


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block")]
    urls = [
        None, "", "no scheme", "http://", "http://A.org/x/y?q", "https://w.a.org/x/1#t", "http://b.a.org/x/yy", "http://b.a.org/",
        "http://aa.org/x/", "http://org/", "http://org", "http://a.org.com/x/", "http://a.org/x/://b", "http://a.org/x/1",
    ] * 3

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host) :])[0], host.lower()
        fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        return host, path, best and best[0] + best[1], best[2] if best else "allow"

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(4)
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: judge(u) for i, u in enumerate(urls)}
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.judge_urls(pages, none, "block").collect()} == {"block"}


def test_words_of_many_questions_are_not_sent_to_all_executors(spark, monkeypatch):
    # Made-up questions, of which two are in the documents.
    words = "river stone garden window silver morning letter bridge candle forest".split()
    asked = [(i, " ".join(words[(i + j * (i + 1)) % 10] + "abcdefghij"[j] for j in range(10))) for i in range(9)]
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    texts = [(1, f"so {asked[2][1]} then"), (2, f"and {asked[7][1]}"), (3, "nothing of the kind is in this text")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    expected = sorted(decontamination.find_questions(documents, benchmark).collect())
    assert [(r.doc_id, r.item_id) for r in expected] == [(1, 2), (2, 7)]
    sent = []
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 20)
    monkeypatch.setattr(decontamination, "_sized", lambda side: sent.append(side.columns) or side)
    assert sorted(decontamination.find_questions(documents, benchmark).collect()) == expected
    assert sent == [["hash"], ["item_id", "n_windows"]]


def test_token_sizes_are_those_of_the_parsed_definition():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, "é".encode(): 257, b"abab": 258}
    tokenizer = Tokenizer.from_str(subwords.definition_from_ranks(ranks))
    tokenizer.add_special_tokens(["abab", "<end>"])
    sizes = subwords.token_sizes(tokenizer)
    assert sizes.tolist() == [len(t) for t in subwords.token_bytes(tokenizer.to_str())]
    assert sizes[256:259].tolist() == [2, 2, 4]
