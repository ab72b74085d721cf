"""Mixing: targets by repeated resharing, words near the targets, and reruns that agree."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pesaflow.llm import mixing
from tests.llm.samples import ODD, frame, prose


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("group", [2, 7, 2000])
def test_words_come_near_the_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    texts = ODD + [prose(i, 5 + i % 37) for i in range(300)]
    names = ["b", "a", None, "é", "hot", "hot", "hot", "z"]
    sources = [names[i * i % 8] for i in range(len(texts))]
    rows = mixing.mix_sources(frame(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.size * row.copies
        assert 0 <= row.copies <= 3
    targets = reshared(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(r.size for r in rows if r.source == source)
    again = mixing.mix_sources(frame(spark, texts, sources).repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)


def test_the_mix_repeats_documents(spark):
    docs = frame(spark, [prose(i, 30) for i in range(60)], ["a"] * 5 + ["b"] * 55)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns
    times = defaultdict(int)
    for row in mix.collect():
        times[row.doc_id] += 1
    assert times == {i: n for i, n in copies.items() if n}
    assert mixing.take_mix(docs.limit(0)).count() == 0
