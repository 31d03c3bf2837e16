"""Finding and masking personal data: patterns propose, checksums confirm, context decides the doubtful."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summa.llm.memory import give_back

#: Kinds found by pattern and checksum alone, then those that the score decides.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "local_phone")

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

#: Spans of the scored kinds count from this score on.
MIN_SCORE = 0.8

#: Characters before a span in which context words are looked for.
CONTEXT = 40

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")

#: Characters of an account number, spaces left out, and the countries whose numbers have that many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_REST = {
    country: re.compile(rf"(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in _IBAN_LENGTHS.items() for country in countries.split()
}
_OTHER_REST = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_CONTEXT_WORDS = {
    "iban": re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank)", re.IGNORECASE),
    "short_card": re.compile(r"\b(?:card|visa|amex|credit|karte|carte|tarjeta)", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:phone|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b", re.IGNORECASE),
}


class Span(NamedTuple):
    """Personal data in ``text[start:end]``, counted in code points."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of those before it."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an international account number without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    """Each ``@`` with a domain takes the run of allowed characters before it."""
    free = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        if start < match.start():
            yield Span("email", start, match.end(), 1.0)
            free = match.end()


def _digit_groups(text: str) -> Iterator[Span]:
    for match in _DIGITS.finditer(text):
        if not 7 <= len(match[0]) <= 40:
            continue
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield Span("card", *match.span(), 1.0)
        elif 13 <= len(digits) <= 15 and luhn(digits):
            yield Span("short_card", *match.span(), 0.6)
        elif 7 <= len(digits) <= 12:
            yield Span("local_phone", *match.span(), 0.5)


def _account_numbers(text: str) -> Iterator[Span]:
    """Account numbers as long as their country's are; for an unknown country all that could belong to one."""
    free = 0
    for match in _IBAN_START.finditer(text):
        start = match.start()
        rest = _IBAN_REST.get(match[0][:2], _OTHER_REST).match(text, match.end()) if start >= free else None
        if rest and mod_97(text[start : rest.end()].replace(" ", "")):
            yield Span("iban", start, rest.end(), 0.9)
            free = rest.end()


def _in_context(text: str, span: Span) -> Span:
    near = _CONTEXT_WORDS[span.kind].search(text, max(0, span.start - CONTEXT), span.start)
    return span._replace(score=min(1.0, span.score + 0.3 * bool(near)))


def find_personal_data(text: str | None) -> list[Span]:
    """All spans of a whole text, ordered by kind and start; none for a null text.

    E-mail and IP addresses, payment cards of 16 to 19 digits that pass the
    Luhn check and international phone numbers are always reported.  An
    account number that passes its mod-97 check starts at 0.9, a shorter card
    number at 0.6 and other digit groups at 0.5; a fitting word shortly before
    adds 0.3, and those that reach ``MIN_SCORE`` without overlapping a span
    of the first four kinds are reported as well.
    """
    text = text or ""
    numbers = list(_digit_groups(text))
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in match[0].split("."))):
            found.append(Span("ip", *match.span(), 1.0))
    found += [span for span in numbers if span.kind == "card"]
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(Span("phone", *match.span(), 1.0))
    doubtful = list(_account_numbers(text))
    doubtful += [_in_context(text, span) for span in numbers if span.kind in _CONTEXT_WORDS]
    doubtful = [span for span in doubtful if span.score >= MIN_SCORE]
    taken = bytearray(len(text) if doubtful else 0)
    for span in found if doubtful else ():
        taken[span.start : span.end] = b"x" * (span.end - span.start)
    for span in doubtful:
        if not any(taken[span.start : span.end]):
            found.append(span)
            taken[span.start : span.end] = b"x" * (span.end - span.start)
    return sorted(found, key=lambda span: (KINDS.index(span.kind), span.start))


def mask_personal_data(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    spans = sorted(find_personal_data(text), key=lambda span: (span.start, KINDS.index(span.kind)))
    if not spans:
        return text
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def _span_lists(texts: pa.Array) -> pa.Array:
    """The spans of each text."""
    give_back()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([[span._asdict() for span in find_personal_data(text.as_py())] for text in texts], kind)


def _masked(texts: pa.Array) -> pa.Array:
    """Each text with its personal data masked."""
    give_back()
    return pa.array([mask_personal_data(text.as_py()) for text in texts], pa.string())


def span_list(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of the given kinds, joined by commas."""
    chosen = F.filter(spans, lambda span: span["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def scan_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, found)`` with the spans of every row of ``docs``, read in place without a shuffle.

    Null and empty texts have no spans; repeated rows are scanned alike; an
    empty table gives an empty result; other columns aren't read.
    """
    return docs.select("doc_id", F.arrow_udf(_span_lists, SPANS)("text").alias("found"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the personal data in ``text`` masked and all other columns unchanged."""
    return docs.withColumn("text", F.arrow_udf(_masked, "string")("text"))
