"""Personal data: identifiers in plain and in disguised form, with exact places.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text itself.  Disguised ones are found in a normalised copy: look-alike
characters become ASCII, digits spelled as words become digits, and "(at)" and
"dot" become their characters.  The copy remembers which characters it came
from, so each identifier is reported where it stands in the source text.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C",
    "Т": "T", "У": "Y", "Х": "X", "І": "I", "Ј": "J", "Ѕ": "S",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N",
    "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "\u2024": ".", "\u3002": ".", "\u2010": "-", "\u2011": "-", "\u2012": "-", "\u2013": "-",
    "\u00a0": " ", "\u2009": " ", "\u202f": " ",
}
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6",
    "sieben": "7", "acht": "8", "neun": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6",
    "siete": "7", "ocho": "8", "nueve": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7",
    "huit": "8", "neuf": "9",
}


def _table() -> dict[int, str]:
    """One character for one: look-alikes, full-width forms and styled digits."""
    table = {ord(k): v for k, v in LOOK_ALIKES.items()}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    table |= {0x1D7CE + i: str(i % 10) for i in range(50)}
    return table


SAME_LENGTH = _table()
ODD = re.compile("[" + "".join(re.escape(chr(c)) for c in sorted(SAME_LENGTH)) + "]")
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_OPEN, _SHUT = r"\s{0,3}[(\[{<]\s{0,3}", r"\s{0,3}[)\]}>]\s{0,3}"
_DOT = rf"(?:{_OPEN}dot{_SHUT}|\s{{1,3}}dot\s{{1,3}})"
DISGUISE = re.compile(
    rf"(?P<at>{_OPEN}at{_SHUT}|(?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}{_DOT}[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))"
    rf"|(?P<digits>(?<!\w)(?:plus[ -])?{_DIGIT}(?:[ ,-]{{1,2}}{_DIGIT})*+(?!\w))"
    r"|(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)", re.IGNORECASE)
HINT = re.compile(r"[(\[{<]\s{0,3}at\s{0,3}[)\]}>]|\bdot\b|[\u00ad\u200b-\u200d\u2060\ufeff]|"
                  + rf"\b{_DIGIT}[ ,-]{{1,2}}{_DIGIT}[ ,-]", re.IGNORECASE)
#: Spelled digits beside other digits, in words or not.
SPELLED = re.compile(rf"\b{_DIGIT}[\s().,\[\]-]{{1,3}}(?:{_DIGIT}\b|[0-9]|dot\b)|[0-9][\s().,\[\]-]{{1,3}}{_DIGIT}\b",
                     re.IGNORECASE)
#: A run of so many spelled digits is a number by itself; shorter ones may be part of one.
LONG_RUN = 7

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written in the usual way: kind, start and end, by start, then kind.

    Each search is linear in the text, also over endless runs of one character.
    """
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append(("email", start, found.end()))
        done = found.end() if found else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m.group())) <= 15:
                spans.append(("phone", *m.span()))
    return _ordered(spans)


def _ordered(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _plain(match: re.Match) -> str:
    if match.lastgroup != "digits":
        return {"at": "@", "dot": ".", "hidden": ""}[match.lastgroup]
    words = re.findall(r"\w+", match.group().lower())
    digits = "".join(DIGIT_WORDS.get(w, "") for w in words)
    # A phone number read out loud often lacks the plus sign.
    return "+" * (words[0] == "plus" or 10 <= len(digits) <= 13) + digits


def normalised(text: str, run: int = LONG_RUN) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its pieces: their bounds in it and in the source.

    Spelled digits become digits in runs of at least ``run``.
    """
    text = text.translate(SAME_LENGTH)
    out, pieces, at, length = [], [], 0, 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal length
        if piece:
            out.append(piece)
            pieces.append((length, length + len(piece), start, end))
            length += len(piece)

    for m in DISGUISE.finditer(text):
        if m.lastgroup == "digits" and sum(w in DIGIT_WORDS for w in re.findall(r"\w+", m.group().lower())) < run:
            continue
        add(text[at:m.start()], at, m.start())
        add(_plain(m), *m.span())
        at = m.end()
    add(text[at:], at, len(text))
    return "".join(out), pieces


def disguised_spans(text: str, run: int = LONG_RUN) -> list[Span]:
    """Identifiers found only after normalising, at their places in the source text."""
    if not (SPELLED.search(text) if run < LONG_RUN else ODD.search(text) or HINT.search(text)):
        return []
    plain, pieces = normalised(text, run)
    starts = [p[0] for p in pieces]

    def source(place: int, is_end: bool) -> int:
        low, high, start, end = pieces[bisect.bisect_right(starts, place - is_end) - 1]
        if high - low == end - start:
            return start + place - low
        return end if is_end else start

    return [(kind, source(a, False), source(b, True)) for kind, a, b in plain_spans(plain)]


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and these with the disguised ones that no plain one of their kind covers."""
    base = plain_spans(text)
    taken = {k: [s[1:] for s in base if s[0] == k] for k in KINDS}

    def new(span: Span) -> bool:
        own = taken[span[0]]
        i = bisect.bisect_right(own, (span[1], len(text)))
        return i == 0 or own[i - 1][1] < span[2]

    spans = _ordered(base + [s for s in disguised_spans(text) if new(s)])
    # A number word after a whole identifier is no part of it, so these must stand apart from the others.
    mixed = disguised_spans(text, 1)
    if mixed:
        ends = {k: [(a, b) for kind, a, b in spans if kind == k] for k in KINDS}

        def apart(span: Span) -> bool:
            own = ends[span[0]]
            i = bisect.bisect_left(own, (span[2],))
            return i == 0 or own[i - 1][1] <= span[1]

        spans = _ordered(spans + [s for s in mixed if apart(s)])
    return base, spans


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redacted(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind, as in ``<EMAIL>``."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end in all_spans(text)[1]:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _report(batches):
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            base, spans = all_spans(text or "")
            kinds = [s[0] for s in base]
            rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(_written(base).encode()).hexdigest(),
                         _written(spans)))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers of each document (doc_id, text).

    Returns doc_id, the number of plain identifiers of each kind, a hash of their
    list and the list of all identifiers, as kind:start:end in characters.  A null
    or empty text has none.  Equal rows get equal results.
    """
    return map_rows(docs.select("doc_id", "text"), _report,
                    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers in text replaced by their kinds; n_chars, if any, follows.

    Null texts stay null, and all other columns are kept as they are.
    """
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    clean = docs.withColumn("text", F.pandas_udf(redact, "string")(F.col("text")))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
