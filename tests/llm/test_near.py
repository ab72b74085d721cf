"""Near duplicates against all pairs of made-up texts."""

from __future__ import annotations

import random

import pytest

from pesaflow.llm import near
from pesaflow.llm.graph import components
from tests.llm.samples import ODD, frame, prose


def variants() -> list[str]:
    rng, out = random.Random(4), []
    for base in range(12):
        words = prose(base, 120, 4000).split()
        for _ in range(rng.randint(1, 14)):
            changed = list(words)
            for _ in range(rng.randint(0, 5)):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(999)}"
            out.append(" ".join(changed))
    return out


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def expected(texts: list) -> dict:
    distinct = list(dict.fromkeys(t or "" for t in texts))
    sets = [shingles(t) for t in distinct]
    links = {i: {j for j in range(len(sets)) if i != j and sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    first = {t: (texts.index(t) if t in texts else texts.index(None)) for t in distinct}
    if None in texts and "" in texts:
        first[""] = min(texts.index(None), texts.index(""))
    out = {}
    for i, text in enumerate(distinct):
        group, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - group
            group |= new
        out[text] = (first[text], len(links[i]), min(first[distinct[j]] for j in group))
    return {i: out[t or ""] for i, t in enumerate(texts)}


@pytest.mark.parametrize("block", [3, 500])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    texts = [t for t in ODD if t is None or len(t) < 1000] + variants()
    texts += texts[20:26]
    rows = near.similar_texts(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.text_id, r.links, r.class_id) for r in rows} == expected(texts)


def test_one_of_each_class_stays(spark):
    docs = frame(spark, variants() + ODD)
    want = {class_id for _, _, class_id in expected(variants() + ODD).values()}
    kept = near.drop_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want
    assert near.similar_texts(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near.choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9995 and bands * rows <= 192


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(500, 500), (7, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}
