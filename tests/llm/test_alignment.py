"""Aligned token groups and pair counts against a plain token-by-token version."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pesaflow.llm import alignment
from pesaflow.llm.tokens import default_path
from tests.llm.samples import ODD, frame, prose


def plain(texts: list[str | None]) -> list[tuple]:
    """The operator's columns after doc_id, from the definition."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    *_, of_a, of_b = alignment.encoders(default_path(), os.path.join(folder, "piece_bpe_32k.model"))
    documents, held = [], Counter()
    for text in texts:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = [b"".join(v.tokens[i] for i in side) for v, side in zip((of_a, of_b), ids)]
        if text and whole != [(" " + text).encode()] * 2:
            ids = [], []
        ends = [np.cumsum([v.lengths[i] for i in side]).tolist() for v, side in zip((of_a, of_b), ids)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        place = [{end: i + 1 for i, end in enumerate(side)} for side in ends]
        groups, start = [], [0, 0]
        for end in shared:
            stop = [side[end] for side in place]
            groups.append(tuple(side[s:e] for side, s, e in zip(ids, start, stop)))
            start = stop
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        documents.append((ids, groups, links))
        held.update(links.keys())
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(len(ids[0]), len(ids[1]), len(groups), links.total(), sum(n for p, n in links.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in links.items()), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
            for ids, groups, links in documents]


def test_equals_the_plain_version(spark):
    rng = random.Random(3)
    marks = " \t\n\r\x00\x0b\x1c\x85\xa0 　​▁'’.,;<|>/_-01234é漢字ßﬁ👍🏽aAbBcC"
    mixed = ["".join(rng.choice(marks) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts = ODD + mixed + mixed[:5] + [prose(i, 30) for i in range(20)] + ["literal ▁ mark", "<s> <unk> </s> <|endoftext|>", "a  b   c", "漢字" * 500]
    for windows in (alignment.BLOCK_WINDOWS, 5):
        rows = alignment.align_tokens(frame(spark, texts), block_windows=windows).collect()
        found = {r.doc_id: tuple(r)[1:] for r in rows}
        assert len(rows) == len(texts)
        for doc_id, want in enumerate(plain(texts)):
            assert found[doc_id] == want, texts[doc_id]


def test_text_without_tokens_and_empty_tables(spark):
    rows = alignment.align_tokens(frame(spark, [None, ""], ids=[7, 7])).collect()
    assert [tuple(r) for r in rows] == [(7, 0, 0, 0, 0, 0, 0, "")] * 2
    assert alignment.align_tokens(frame(spark, ["a"]).limit(0)).count() == 0


def test_blocks_are_written_and_read_one_at_a_time(spark, tmp_path, monkeypatch):
    """Memory must not grow with the blocks of a task, so each has a row group of its own."""
    monkeypatch.setattr(alignment, "new_location", lambda *_: str(tmp_path / "blocks"))
    alignment.align_tokens(frame(spark, [prose(i, 10_000) for i in range(60)]).coalesce(1), block_windows=5)
    files = [pq.ParquetFile(file).metadata for file in (tmp_path / "blocks").glob("*.parquet")]
    assert [file.num_row_groups for file in files] == [file.num_rows for file in files] and files[0].num_rows > 1
