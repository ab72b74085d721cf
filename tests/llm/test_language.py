"""Language scores: exact counts against plain Python, and held-out quality of the model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pesaflow.llm import language
from tests.llm.samples import ODD, frame


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def ordered(seed: int) -> str:
    """Made-up text in which each word mostly settles the next."""
    rng, at, out = random.Random(seed), seed % 200, []
    for _ in range(80):
        out.append(f"W{at}" if rng.random() < 0.5 else f"w{at}")
        at = (at * 7 + rng.choice([1, 1, 1, 2])) % 200
    return " ".join(out)


@pytest.mark.parametrize("most", [256 << 20, 3000])
def test_scores(spark, monkeypatch, most):
    monkeypatch.setattr(language, "MODEL_BYTES", most)
    monkeypatch.setattr(language, "SHARD_BYTES", 4000)
    texts = ODD + [ordered(i) for i in range(200)] + ["É É unseen"]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in language.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    assert len(rows) == len(texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        said = words(text)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in said)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(said), sum(counts[w] > 0 for w in said), n)
        assert rows[i].base_score == pytest.approx(base)
    held_out = [rows[i] for i in range(len(ODD), len(texts) - 1) if i % 5 == 0]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_filter_returns_counts_to_the_power():
    keys = language.mix(np.arange(1, 20_001, dtype=np.uint64))
    counts = np.arange(20_000) % 40 + 1
    bits = language.build_filter(keys[:10_000], counts[:10_000])
    part = language.Part(63, 0, keys[:0], counts[:0], np.zeros(2, np.int64), np.full(2, 8 * len(bits)), bits)
    levels = np.zeros(20_000, np.int64)
    part.pair_levels(keys, levels)
    true = np.log2(counts[:10_000]).astype(int) + 1
    assert (levels[:10_000] >= true).all() and (levels[:10_000] == true).mean() > 0.95
    assert (levels[10_000:] == 0).mean() > 0.95


def test_nothing_to_learn_from(spark):
    docs = frame(spark, ["a b", None])
    assert {r.score for r in language.score_texts(docs, F.lit(False)).collect()} == {0.0}
    assert language.score_texts(docs.limit(0), F.lit(True)).count() == 0
