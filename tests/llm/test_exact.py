"""Exact copies: groups against plain Python, also when the hash collides."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pesaflow.llm import exact
from tests.llm.samples import ODD, frame

TEXTS = ODD + ["copy"] * 40 + ["copy ", "Copy", "b", "b"]


@pytest.mark.parametrize("hash_of", [exact.content_hash, lambda text: F.substring(F.md5(text), 1, 1)])
@pytest.mark.parametrize("largest", [True, False])
def test_groups(spark, hash_of, largest):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    got = exact.copy_groups(frame(spark, TEXTS), hash_of, largest).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        group = groups[TEXTS[row.doc_id] or ""]
        keep = max(group) if largest else min(group)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(group), row.doc_id == keep)
        assert row.text_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()


def test_one_whole_row_of_each_group_stays(spark):
    docs = frame(spark, TEXTS)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    stays = {(text or ""): i for i, text in enumerate(TEXTS)}
    assert {(r.doc_id, r.text, r.spans) for r in kept.collect()} == {(i, TEXTS[i], i) for i in stays.values()}


def test_null_ids_and_empty_tables(spark):
    docs = frame(spark, ["x", "x", "y"], ids=[None, 7, None])
    assert {(r.doc_id, r.text) for r in exact.drop_copies(docs).collect()} == {(7, "x"), (None, "y")}
    assert {(r.doc_id, r.text) for r in exact.drop_copies(docs, largest=False).collect()} == {(7, "x"), (None, "y")}
    assert exact.copy_groups(docs.limit(0)).count() == 0
