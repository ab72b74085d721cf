"""Repeated passages against a plain count of all windows of made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pesaflow.llm import repeats
from tests.llm.samples import ODD, frame, prose


def plain(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((kept, sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))))
    return out


@pytest.mark.parametrize(("length", "often"), [(400, 5000), (64, 5000), (64, 3), (400, 1)])
def test_removes_what_a_plain_count_removes(spark, monkeypatch, length, often):
    monkeypatch.setattr(repeats, "OFTEN", often)
    monkeypatch.setattr(repeats, "BUCKET", 50)
    rng = random.Random(length)
    shared = [prose(900 + i, rng.choice([12, 70, 75, 90, 200]), 3000) for i in range(8)]
    texts = [t if t is None else t[:3000] for t in ODD]
    for i in range(60):
        texts.append(" ".join([prose(i, rng.randint(0, 60), 3000), *rng.sample(shared, rng.randint(0, 3)), prose(100 + i, rng.randint(0, 60), 3000)]))
    texts += [texts[-1], shared[4] + shared[4], "é" * 500, "abc" * 200]
    want = plain([(t or "").encode() for t in texts], length)
    rows = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts), length).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row = rows[i]
        assert (bytes(row.kept), len(row.removed)) == want[i], i
        assert row.n_bytes == len((text or "").encode()) and row.n_removed == row.n_bytes - len(row.kept)


def test_empty_table(spark):
    assert repeats.remove_repeats(frame(spark, ["a"]).limit(0)).count() == 0


def test_passages_in_two_documents(spark):
    """Passages of 51 to 120 words go from both documents once they have 400 bytes, and stay below that."""
    passages = [prose(10_000 + n, n, 5000) for n in range(51, 121)]
    around = lambda i: (prose(20_000 + i, 70, 9000), prose(30_000 + i, 70, 9000))
    texts = [f"{before} {passages[i % len(passages)]} {after}" for i in range(2 * len(passages)) for before, after in [around(i)]]
    rows = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    lengths = [len(p.encode()) for p in passages]
    assert min(lengths) < 380 and max(lengths) > 500
    for i, text in enumerate(texts):
        length, kept = lengths[i % len(passages)], bytes(rows[i].kept).decode()
        if length >= 400:
            assert passages[i % len(passages)][:200] not in kept and length <= rows[i].n_removed <= length + 10
        elif length < 390:  # The same characters around a passage may lengthen it.
            assert kept == text
