"""Packing: an exact round trip of the token ids, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from pesaflow.llm import packing
from tests.llm.samples import ODD, frame, prose


def test_bins_hold_all_items_and_are_few():
    rng = random.Random(5)
    for n in (0, 1, 12, 200, 3000):
        lengths = [rng.randint(1, 1000) for _ in range(n)]
        bins = packing.complete_bins(lengths, 1000)
        assert sorted(x for items in bins for x in items) == sorted(lengths)
        assert all(sum(items) <= 1000 for items in bins)
        assert len(bins) <= len(packing.best_fit(lengths, 1000))
    # Best fit opens four bins here; the search finds the three that suffice.
    hard = [6, 5, 5, 5, 4, 3, 2]
    assert len(packing.complete_bins(hard, 10)) == 3


def test_lengths_of_all_partitions_are_packed_together(spark):
    # Words of one token each. No two of the long texts fit in a sequence, but each has room for a short one.
    texts = [" the" * 600] * 300 + [" the" * 400] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartitionByRange(2, "doc_id")
    assert packing.pack_documents(docs).select("sequence_id").distinct().count() == 300


def test_pieces_hold_the_tokens_of_each_text(spark):
    texts = ODD + [prose(i, 40 * i) for i in range(40)] + ["literal <|endoftext|> mark", "<|endoftext|><|endoftext|>  \n<|endoftext|"]
    rows = packing.pack_documents(frame(spark, texts)).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        pieces = sorted(documents[doc_id], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 1024 for r in pieces[1:])
    for pieces in sequences.values():
        at = 0
        for row in sorted(pieces, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 + 6
    assert packing.pack_documents(frame(spark, ["a"]).limit(0)).count() == 0


def test_sequences_do_not_depend_on_partitions(spark):
    texts = [prose(i, 20 + i % 90) for i in range(400)] + ODD + [prose(3, 50)] * 20
    docs = frame(spark, texts, ids=[None if i % 50 == 0 else i // 2 for i in range(len(texts))])

    def sequences(parts: int) -> Counter:
        shared = defaultdict(list)
        for r in packing.pack_documents(docs.repartition(parts)).collect():
            shared[r.sequence_id].append((r.offset, r.doc_id, r.piece, r.ids))
        return Counter(tuple(sorted(pieces, key=lambda p: p[0])) for pieces in shared.values())

    assert sequences(3) == sequences(7)
