"""Personal data in texts: patterns propose spans, checksums confirm them, context words set the score.

Emails, IPv4 addresses, payment cards (Luhn) and international phone numbers
are found wherever they stand.  Bank accounts (IBAN, mod-97) need a right
checksum.  Social security numbers and national phone numbers look like
ordinary numbers, so they only count where a word nearby names them.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.llm.texts import keyed_texts

KINDS = ["email", "ip", "card", "phone", "iban", "ssn", "local_phone"]
BASE_KINDS = KINDS[:4]
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9-])")

# Score of a confirmed span without context, and words that raise it when they stand near.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "ssn": 0.3, "local_phone": 0.3}
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"ip|address|server|host|login",
    "card": r"card|visa|mastercard|credit|debit|payment",
    "phone": r"phone|call|mobile|tel|fax|contact",
    "iban": r"iban|bank|account|transfer",
    "ssn": r"ssn|social security|taxpayer",
    "local_phone": r"phone|call|mobile|tel|fax",
}
NEARBY = {kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in CONTEXT.items()}
LEAST_SCORE = 0.5


class Span(NamedTuple):
    """Where personal data stands in a text, in characters, and how sure the finding is."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the mailbox before it; the text is read backwards from each @ only as far as the mailbox goes."""
    last = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        width = 64
        while True:
            low = max(last, start - width)
            size = MAILBOX.match(text[low:start][::-1]).end()
            if size < start - low or low == last:
                break
            width *= 8
        if size:
            last = match.end()
            yield start - size, last


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(number := _digits(match[0])) <= 19 and passes_luhn(number):
            yield "card", *match.span()
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(_digits(match[0])) <= 15:
                yield "phone", *match.span()
    for match in IBAN.finditer(text):
        if passes_mod_97(match[0]):
            yield "iban", *match.span()
    yield from (("ssn", *match.span()) for match in SSN.finditer(text))
    yield from (("local_phone", *match.span()) for match in LOCAL_PHONE.finditer(text))


def find_personal_data(text: str) -> list[Span]:
    """Spans by kind, then start.  Kinds that need a checksum or context never overlap the first four."""
    found: list[Span] = []
    base: list[tuple[int, int]] = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = SCORES[kind] + CONTEXT_SCORE * bool(NEARBY[kind].search(near))
        if kind in BASE_KINDS:
            base.append((start, end))
        else:
            if len(base) > 1:
                base.sort()
            at = bisect_left(base, (end, end))
            if score < LEAST_SCORE or any(b > start for _, b in base[max(0, at - len(BASE_KINDS)) : at]):
                continue
        found.append(Span(kind, start, end, min(1.0, round(score, 2))))
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans, redacted): personal data in each whole text, and the text with ``<kind>`` in its place.

    A span has kind, start, end (characters, end exclusive) and score.  NULL
    and empty texts have none and come out empty; rows without a doc_id are
    left out; repeated rows are searched once each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, redacted = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = find_personal_data(text)
                spans.append([s._asdict() for s in found])
                redacted.append(redact(text, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, SPANS_TYPE), pa.array(redacted, pa.string())], names=["doc_id", "spans", "redacted"]
            )

    return keyed_texts(docs, id_col, text_col).mapInArrow(search, f"doc_id long, spans {SPANS_SCHEMA}, redacted string")


SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join(parts) + text[at:] if parts else text


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each basic kind, a digest of these, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
