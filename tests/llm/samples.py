"""Small made-up documents with odd rows, shared by the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans int, ids int"


def frame(spark: SparkSession, texts: list, sources: list | None = None, ids: list | None = None) -> DataFrame:
    """Documents with two extra columns whose names clash with operators' outputs."""
    rows = [(ids[i] if ids else i, text, None, sources[i] if sources else "a", len(text or ""), i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 500) -> str:
    """Invented sentences over a fixed vocabulary."""
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        size = min(rng.randint(5, 12), words - len(out))
        out += [f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(size - 1)] + [f"end{rng.randrange(9)}."]
    return " ".join(out)


ODD = [None, "", " \n\t ", "one", "naïve – 漢字 text with wide spaces", "a\nb\n\nb\n a", "\x00 nul \x0b byte", "x" * 300_000,
       "tie tie tie tie", "tie tie tie tie", "last line\n"]
