"""Spans of personal data: patterns propose, checksums confirm, context adjusts."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marginlake.llm.text_blocks import slices

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("score", pa.float64())]))

# An address is found from its @ sign: the local part is the longest run of these before it.
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
ANY_DIGIT = re.compile("[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a number, since it takes whole numbers.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
# Countries by the length of their account numbers; of other codes the whole run is taken.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN_REST = {country: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (length - 4))
             for length, countries in IBAN_LENGTHS.items() for country in countries.split()}
OTHER_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){1,4}(?![\w-]|\.[0-9])")

# Words that make a span of the kind more likely when they stand shortly before it.
CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write|correo|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|client)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|tarjeta|carte|karte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|konto|cuenta|compte)\b"),
}
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
BONUS, NEEDED, REACH = 0.3, 0.5, 40


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces has valid ISO 7064 check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            used = domain.end()
        at = text.find("@", max(used, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while head := IBAN_START.search(text, at):
        at = head.end()
        rest = IBAN_REST.get(head[1], OTHER_REST).match(text, at)
        if rest and mod_97((head[0] + rest[0]).replace(" ", "")):
            yield head.start(), rest.end()
            at = rest.end()


def _outside(found: list[tuple[str, int, int]], spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that overlap nothing found so far; both this and the search take time in proportion to the text."""
    taken = sorted((start, end) for _, start, end in found)
    at = reach = 0
    for first, last in spans:  # in order, and apart from each other
        while at < len(taken) and taken[at][0] < last:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= first:
            yield first, last


def _digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of each span, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    if ANY_DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
        found += [("iban", *span) for span in _outside(found, _ibans(text))]
        local = (m.span() for m in LOCAL_PHONE.finditer(text) if 7 <= len(_digits(m[0])) <= 12)
        found += [("local_phone", *span) for span in _outside(found, local)]
    scored = []
    for kind, start, end in found:
        near = CONTEXT[kind.removeprefix("local_")].search(text, max(0, start - REACH), start)
        score = min(1.0, SCORE[kind] + BONUS * bool(near))
        if score >= NEEDED:
            scored.append((kind, start, end, score))
    return scored


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    The kinds are ``email``, ``ip`` (four parts of 255 at most), ``card`` (16 to 19 digits
    that pass Luhn), ``phone`` (international form, 8 to 15 digits), ``iban`` (mod-97) and
    ``local_phone`` (only after a word such as "phone").  Spans of one kind never overlap;
    the last two kinds never overlap any other span.  A context word within 40 characters
    before a span raises its score.

    Returns one row per input row: the id and ``spans``, an array of kind, start, end and
    score by kind as listed, then start.  Offsets count code points, the end excluded.
    A null or empty text has no spans; further columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "score")
        for batch in slices(batches, "text", 16 << 20):
            spans = [[dict(zip(names, span)) for span in find_spans(text)] if text else []
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, ARROW_SPANS)], ["id", "spans"])

    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(find, "id long, spans " + SPANS).withColumnRenamed("id", id_column)
