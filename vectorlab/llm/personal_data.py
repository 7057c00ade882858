"""Find personal data in text, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as written.
Disguised ones are found after a chain of transducers has undone look-alike letters,
spelled digits and written-out ``at`` and ``dot``. Each transducer keeps, for every
character it puts out, where that character began and ended in the source, so a span
found in the rewritten text maps back to the characters that a redaction must cover.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

#: Cyrillic and Greek letters that look like Latin ones, and other forms of the Latin i and s.
LOOK_ALIKES = str.maketrans(
    "авеіјкмнорсѕтухԁԛԝАВЕІЈКМНОРСЅТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧıİſ",
    "abeijkmhopcstyxdqwABEIJKMHOPCSTYXaeikvoptuxABEZHIKMNOPTYXiIs",
)

#: Digits spelled out in English, Spanish, French and German.
SPELLED = {
    "0": ("zero", "oh", "cero", "zéro", "null"),
    "1": ("one", "uno", "un", "eins"),
    "2": ("two", "dos", "deux", "zwei"),
    "3": ("three", "tres", "trois", "drei"),
    "4": ("four", "cuatro", "quatre", "vier"),
    "5": ("five", "cinco", "cinq", "fünf"),
    "6": ("six", "seis", "sechs"),
    "7": ("seven", "siete", "sept", "sieben"),
    "8": ("eight", "ocho", "huit", "acht"),
    "9": ("nine", "nueve", "neuf", "neun"),
}
_DIGIT = {word: digit for digit, words in SPELLED.items() for word in words}

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats take whole runs of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBER_WORD = "|".join(sorted(_DIGIT, key=len, reverse=True))
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_DOT_WORD, _AT_WORD = r"(?:dot|punto|punkt|point)", r"(?:arroba|arobase)"
_DOT = rf"(?:{_OPEN}(?:{_DOT_WORD}|\.){_CLOSE}|\s{_DOT_WORD}\s|\.)"
_AT = rf"(?:{_OPEN}(?:at|@|{_AT_WORD}){_CLOSE}|\s(?:at|{_AT_WORD})\s|\s?@\s?)"
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9_%+-])[A-Za-z0-9_%+-]{{1,64}}(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,4}}"
    rf"{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,8}}",
    re.I,
)
# Spelled digits and groups of digits with what may stand between them in a number or an IP address.
_SPELLED_RUN = re.compile(
    rf"\b(?:(?:{_NUMBER_WORD}|[0-9]++)\b(?:[\s,().\[\]{{}}<>-]|{_DOT_WORD}\b)*+){{2,}}+", re.I
)
_NUMBER = re.compile(rf"\b(?P<word>{_NUMBER_WORD})\b(?:[\s,]+(?=(?:{_NUMBER_WORD}|[0-9]+)\b))?", re.I)
#: Digits that a spelled run must have; one with the dots of an IP address needs no more than those.
LEAST_DIGITS = 7
_HIDDEN_IP = re.compile(rf"(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3}}", re.I)
_DOTS = re.compile(_DOT, re.I)
_SYMBOL = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)
#: Every way to write an at or a dot that is a disguise by itself; " at " alone is a common word.
_DISGUISE = re.compile(
    rf"[\[({{<]\s?(?:at|{_AT_WORD}|{_DOT_WORD}|[@.])\s?[\])}}>]|\s(?:{_AT_WORD}|{_DOT_WORD})\s|\s@|@\s", re.I
)
_BARE_WORD = re.compile(r"\s[a-z]+\s", re.I)
#: Ends of host names after bare words, which are common in prose: country codes that are English words are left out.
_KNOWN_ENDS = frozenset(
    "com net org edu gov mil int info biz io ai app dev co uk us eu de fr es it nl ch at be pt mx ar br ca au jp cn in "
    "ru pl se no dk fi ac ae af al ao az ba bd bg bh bo by bz cd cl cm cr cu cy cz dz ec ee eg et ge gh gr gt hk hn hr "
    "ht hu ie il iq ir jm jo ke kg kh kr kw kz lb li lk lt lu lv ly mc md mg mk ml mm mn mt mu mv mz na ne ng ni np nz "
    "om pe pg ph pk pr py qa re ro rs rw sa sg si sk sn su sv sy th tn tr tt tv tw tz ua ug uy uz ve vn ye za zm zw".split()
)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits."""
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written: start, end and kind, by start and then kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.stops: list[int] | range = range(1, len(text) + 1)

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put new text in place of ordered spans; it stands for all they stood for."""
        if not changes:
            return
        parts, starts, stops, done = [], [], [], 0
        for a, b, new in changes:
            parts += [self.text[done:a], new]
            starts += [*self.starts[done:a], *[self.starts[a]] * len(new)]
            stops += [*self.stops[done:a], *[self.stops[b - 1]] * len(new)]
            done = b
        parts.append(self.text[done:])
        self.starts = starts + [*self.starts[done:]]
        self.stops = stops + [*self.stops[done:]]
        self.text = "".join(parts)


def _plain_character(c: str) -> str:
    if c.isdigit():
        return str(unicodedata.digit(c))
    same = unicodedata.normalize("NFKC", c)
    return same if len(same) == 1 and same.isascii() else c


def _undo_look_alikes(text: str) -> str:
    """Look-alike letters and digits as ASCII, one character for each."""
    if text.isascii():
        return text
    text = text.translate(LOOK_ALIKES)
    unusual = {c for c in set(text) if ord(c) > 0x24F}
    return text.translate({ord(c): _plain_character(c) for c in unusual}) if unusual else text


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Spelled digits of runs that are long enough for a number or an IP address."""
    for run in _SPELLED_RUN.finditer(text):
        words = list(_NUMBER.finditer(run[0]))
        if words and (
            len(words) + sum(c.isdigit() for c in run[0]) >= LEAST_DIGITS or len(_DOTS.findall(run[0])) >= 3
        ):
            for word in words:
                yield run.start() + word.start(), run.start() + word.end(), _DIGIT[word["word"].lower()]


def _address_symbols(address: str) -> list[re.Match]:
    """What stands for ``@`` and ``.`` in a disguised address, up to its last likely ending."""
    symbols = list(_SYMBOL.finditer(address))
    at = next(i for i, s in enumerate(symbols) if s["at"])
    stop = len(address)
    for last in range(len(symbols) - 1, at, -1):
        end = address[symbols[last].end() : stop].lower()
        bare = any(_BARE_WORD.fullmatch(s[0]) for s in symbols[at : last + 1])
        if end in _KNOWN_ENDS if bare else len(end) > 1 and (end.isalpha() or end.startswith("xn--")):
            kept = symbols[: last + 1]
            return kept if any(_DISGUISE.search(s[0]) for s in kept) else []
        stop = symbols[last].start()
    return []


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of the source."""
    source = Rewritten(_undo_look_alikes(text))
    if not _DIGIT.keys().isdisjoint(re.split(r"[\s,().\[\]{}<>-]+", source.text.lower())):
        source.replace(list(_spelled_digits(source.text)))
        source.replace([(*m.span(), "+") for m in re.finditer(r"\bplus\s(?=[0-9])", source.text, re.I)])
    if _DISGUISE.search(source.text):
        source.replace(
            [
                (m.start() + s.start(), m.start() + s.end(), ".")
                for m in _HIDDEN_IP.finditer(source.text)
                for s in _DOTS.finditer(m[0])
            ]
        )
        source.replace(
            [
                (m.start() + s.start(), m.start() + s.end(), "@" if s["at"] else ".")
                for m in _ADDRESS.finditer(source.text)
                for s in _address_symbols(m[0])
            ]
        )
    if source.text == text:
        return []
    return [(source.starts[a], source.stops[b - 1], kind) for a, b, kind in plain_spans(source.text)]


def all_spans(text: str) -> list[tuple[int, int, str, bool]]:
    """Plain spans, and disguised ones that overlap no plain span of their kind."""
    plain = plain_spans(text)
    found = [(*s, True) for s in plain]
    for a, b, kind in disguised_spans(text):
        if not any(k == kind and a < y and x < b for x, y, k in plain):
            found.append((a, b, kind, False))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_personal_data(text: str | Column) -> Column:
    """``array<struct<kind, start, stop, plain>>`` of each whole text, in characters.

    ``plain`` is false for disguised data. Null and empty texts have no spans.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("plain", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:long,stop:long,plain:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (all_spans(text.as_py() or "") for text in batch)
            yield pa.array(
                [[{"kind": k, "start": a, "stop": b, "plain": p} for a, b, k, p in row] for row in rows],
                pa.list_(item),
            )

    return spans(text)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document has personal data, with counts of the plainly written."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = documents.select("doc_id", find_personal_data("text").alias("found"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: ~s["plain"])).cast("long").alias("n_disguised"),
    )
