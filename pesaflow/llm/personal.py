"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby
raise or lower the score of each.

E-mail and IP addresses, long card numbers and international phone numbers are reported
whatever stands around them. IBANs must pass mod 97. Short card numbers (13 to 15 digits) and
social security numbers look like many harmless numbers, so they also need a telling word
nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pesaflow.llm.text import map_texts

# Possessive repeats and the look-behind change no match; they keep long runs linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Characters of an IBAN by country.
_IBAN_LENGTHS = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
_SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "payment", "cvv"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
    "short_card": ("card", "visa", "mastercard", "amex", "payment", "cvv"),
    "iban": ("iban", "account", "bank", "konto", "transfer"),
    "social": ("ssn", "social security", "tax id"),
}
AGAINST = ("version", "example", "isbn", "order no", "serial")
WINDOW = 40


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    plain = iban.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """The pattern also takes in capitals that follow a number, so its country's length decides
    where an IBAN ends. The search goes on behind it, or at the next word if there is none."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        length = _IBAN_LENGTHS.get(text[start:start + 2])
        if length:
            places = [at for at in range(start, end) if text[at] != " "]
            end = places[length - 1] + 1 if len(places) >= length else start
        whole = end > start and not text[end:end + 1].isalnum()
        if whole and mod_97(text[start:end]):
            yield start, end
        else:
            end = start + 1
        m = _IBAN.search(text, end)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        while domain and start > last and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def proposals(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Confirmed spans by kind, with the score their form alone deserves."""
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    if not re.search("[0-9]", text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            yield "ip", *m.span(), 0.7
    cards = [(m.span(), re.sub("[ -]", "", m[0])) for m in _DIGITS.finditer(text) if m.end() - m.start() >= 13]
    for span, digits in cards:
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *span, 0.8
    for m in _PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            yield "phone", *m.span(), 0.7
    for span, digits in cards:
        if 13 <= len(digits) <= 15 and luhn(digits):
            yield "short_card", *span, 0.3
    for start, end in _ibans(text):
        yield "iban", start, end, 0.8
    for m in _SOCIAL.finditer(text):
        yield "social", *m.span(), 0.3


def find(text: str, least: float = 0.5) -> list[Span]:
    """All spans of a text that reach the score ``least``, by kind and start.

    A telling word within WINDOW characters adds 0.3, a misleading one takes 0.1 away, so what
    the form alone proves stays in.
    """
    found = []
    for kind, start, end, score in proposals(text):
        near = (text[max(0, start - WINDOW):start] + " " + text[end:end + WINDOW]).lower()
        score += 0.3 * any(word in near for word in CONTEXT[kind]) - 0.1 * any(word in near for word in AGAINST)
        if score >= least:
            found.append(Span(kind, start, end, round(min(score, 1.0), 2)))
    order = list(CONTEXT)
    return sorted(found, key=lambda span: (order.index(span.kind), span.start))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType()), StructField("score", DoubleType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and the spans of personal data in each text, in code points, end exclusive.

    A null or empty text has an empty list. Repeated documents each get their own row.
    """
    def compute(part: pa.RecordBatch, _) -> list[pa.Array]:
        texts = part.column("text").to_pylist()
        return [pa.array([[span._asdict() for span in find(text or "", least)] for text in texts], _ARROW)]

    return map_texts(docs, ["doc_id"], [StructField("spans", SPANS)], compute)
