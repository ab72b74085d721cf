"""Measures against plain Python, and held-out accuracy of the learned scores."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pesaflow.llm import classifier
from pesaflow.llm.text import Texts
from tests.llm.samples import ODD, frame, prose


def plain(text: str) -> dict[str, float]:
    """Some measures from their names."""
    words, n_bytes = text.encode().split(), len(text.encode())
    lines = [line for line in text.split("\n") if line.encode().split()]
    part = lambda n, whole: n / max(whole, 1)
    folded = [bytes(b + 32 if 65 <= b <= 90 else b for b in w) for w in words]
    often, phrases = Counter(folded), Counter(zip(folded, folded[1:], folded[2:]))
    return {"words": len(words), "longest word": max(map(len, words), default=0), "lines": len(lines), "bars": part(text.count("|"), n_bytes),
            "same word again": part(sum(a == b for a, b in zip(folded, folded[1:])), len(words)), "distinct words": part(len(often), len(words)),
            "repeated phrases": part(sum(n for n in phrases.values() if n > 1), len(words)), "commonest word": part(max(often.values(), default=0), len(words)),
            "repeated lines": part(sum(n for n in Counter(lines).values() if n > 1), len(lines)),
            "non-ascii": part(sum(b > 127 for b in text.encode()), n_bytes)}


def test_measures():
    texts = [t or "" for t in ODD] + [prose(i, 60, 20) for i in range(20)] + ["", "A | B\nA | B\nc d c d c d E"]
    found = classifier.measures(Texts(pa.array(texts)))
    assert found.shape == (len(texts), len(classifier.MEASURES)) and np.isfinite(found).all()
    for text, row in zip(texts, found):
        got = dict(zip(classifier.MEASURES, row))
        for name, value in plain(text).items():
            assert abs(got[name] - value) < 1e-9, (name, text[:60])


def test_interactions_are_learned():
    """Neither measure alone tells the label here."""
    values = np.random.default_rng(2).random((4000, 3))
    labels = ((values[:, 0] > 0.5) != (values[:, 2] > 0.5)).astype(float)
    model = classifier.boost(values[:3000], labels[:3000])
    assert next(iter(model.pairs)) == (0, 2)
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def junk(seed: int) -> str:
    """Text made up to be bad: shouted, stuffed with symbols or said again and again."""
    words, rng = prose(seed, 60).split(), random.Random(seed)
    return " ".join([[w.upper() + "!!" for w in words], [w + "$$" for w in words], [w for w in words[:12] for _ in range(5)]][rng.randrange(3)])


def test_held_out_accuracy_and_odd_rows(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i, 60) for i in range(600)] + ODD
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (7, None), (9, 1), (10 ** 6, 0)], "doc_id bigint, quality int")
    model = classifier.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in classifier.score_quality(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in range(400, 600)]) > 0.95
    again = classifier.score_quality(docs.repartition(5), classifier.fit_quality(docs.repartition(2), labels)).collect()
    assert {r.doc_id: r.score for r in again} == scores


def test_without_labels_or_rows(spark):
    docs = frame(spark, [None, "", "one"])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in classifier.score_quality(docs, classifier.fit_quality(docs, none)).collect()} == {0.5}
    one = none.sparkSession.createDataFrame([(0, 1), (1, 1)], "doc_id bigint, quality int")
    assert classifier.score_quality(docs, classifier.fit_quality(docs, one)).where(F.col("score") != 0.75).count() == 0
    assert classifier.score_quality(docs.limit(0), classifier.fit_quality(docs.limit(0), one)).count() == 0
