"""Personal data against plain patterns. All numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pesaflow.llm import personal
from tests.llm.samples import ODD, frame

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_ibans_end_where_their_country_says():
    spanish, german = "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"
    for text, want in [(f"IBAN {spanish} BIC CAIXESBB", [spanish]), (f"{spanish} {german} COBADEFF", [spanish, german]),
                       (f"REF AB12 3456 {german}", [german]), (f"{german}, {spanish}", [german, spanish]), (f"{spanish}7", []),
                       ("IBAN AT611904300234573201 BIC", ["AT611904300234573201"])]:
        assert [text[s.start:s.end] for s in personal.find(text) if s.kind == "iban"] == want, text


def test_base_kinds_match_plain_patterns():
    rng = random.Random(3)
    pool = ["4111111111111111", "4111 1111 1111 1111", "1.2.3.4", "256.1.1.1", "a.b@c.d", "@", ".", "+", "-", " ", "é", "+1 (555) 010-9999", "7", "00", "x", "@c-d.e", "version "]
    for _ in range(20_000):
        text = "".join(rng.choice(pool) for _ in range(rng.randint(1, 9)))
        got = [(s.kind, s.start, s.end) for s in personal.find(text) if s.kind in PLAIN]
        assert got == plain(text), text


def test_checksums_and_context_decide_the_rest():
    kinds = lambda text: [s.kind for s in personal.find(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 now") == ["iban"]
    assert kinds("pay to GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("amex card 378282246310005") == ["short_card"] and kinds("part 378282246310005") == []
    assert kinds("ssn 123-45-6789") == ["social"] and kinds("range 123-45-6789") == []


def test_every_document_has_a_row(spark):
    texts = ODD + ["9" * 200_000, "a" * 200_000 + "@", "+" + "(" * 100_000, "x@y.zz"]
    rows = {r.doc_id: r.spans for r in personal.personal_data(frame(spark, texts)).collect()}
    assert len(rows) == len(texts) and [i for i, spans in rows.items() if spans] == [len(texts) - 1]
