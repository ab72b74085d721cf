"""Digests of the reports against plain Python over the smallest table set."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pytest

from pesaflow.llm import queries
from pesaflow.llm.tokens import default_path, encode
from tests.llm.test_personal import plain

sha = lambda text: hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def texts(spark, folder) -> dict:
    return {r.doc_id: r.text or "" for r in queries.documents(spark, folder).collect()}


def test_personal_data(spark, folder):
    docs = texts(spark, folder)
    rows = queries.personal_data(spark, folder).collect()
    assert len(rows) == queries.documents(spark, folder).count()
    for row in rows:
        spans = plain(docs[row.doc_id])
        times = Counter(kind for kind, *_ in spans)
        line = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(times[kind] for kind in queries.BASE_KINDS)
        assert row.base_sha256 == sha(line) and row.spans.startswith(line)


def test_sequences_and_mix(spark, folder):
    docs = texts(spark, folder)
    for row in queries.packed_sequences(spark, folder).collect():
        ids = [*encode(default_path(), [docs[row.doc_id]])[0].tolist(), 2][row.start:row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    for row in queries.source_mix(spark, folder).collect():
        assert row["size"] == len(docs[row.doc_id].encode().split()) and row.taken <= 3 * row["size"]


def test_held_out_documents(spark, folder):
    for row in queries.language_scores(spark, folder).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
