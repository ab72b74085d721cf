"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

Word and word-pair counts are gathered from the training texts and dealt by hash to shards.
Each shard keeps exact word counts, and its pair counts in a Bloom filter: a count of about
2**q is entered under the levels 0 to q, and read back by asking for one level after the other
until one is missing. A pair seldom seen thus takes one entry of a few bits.

The workers get the shards by broadcast. A model larger than MODEL_BYTES goes out in several
parts, one after the other; what each part knows about the tokens is written with the texts, so
every size gives the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pesaflow.llm.text import Texts, combine, map_texts, mix, pieces
from pesaflow.session import new_location

MODEL_BYTES = 256 << 20
SHARD_BYTES = 8 << 20  # training text per shard
FLUSH_TOKENS = 1_000_000
BITS_PER_ENTRY = 8
PROBES = 4
SMOOTHING = 50.0
FLOOR = 0.1
END = np.uint64(0xE5D0)


class Tokens(NamedTuple):
    """Word hashes of texts, each text closed by END; the token before each; and its row."""

    word: np.ndarray
    before: np.ndarray
    row: np.ndarray


def tokens(texts: Texts) -> Tokens:
    ends = np.cumsum(texts.per_row(texts.word_rows) + 1) - 1
    word = np.full(len(texts.word_rows) + texts.rows, END, np.uint64)
    inside = np.ones(len(word), bool)
    inside[ends] = False
    word[inside] = texts.word_hashes(lower=True)
    before = np.roll(word, 1)
    before[:1] = END
    row = np.zeros(len(word), np.int64)
    row[ends[:-1] + 1] = 1
    return Tokens(word, before, np.cumsum(row))


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits under which a level of each key is entered."""
    start, step = mix(keys + np.uint64(2 * level + 1)), mix(keys ^ np.uint64(2 * level + 2)) | np.uint64(1)
    for probe in range(PROBES):
        yield (start + np.uint64(probe) * step) % np.asarray(sizes, np.uint64)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A Bloom filter, as bytes, of keys with their quantised counts."""
    levels = np.log2(np.maximum(counts, 1)).astype(np.int64)
    size = max(64, int((levels + 1).sum()) * BITS_PER_ENTRY)
    bits = np.zeros(size, bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        for place in _places(keys[levels >= level], level, size):
            bits[place.astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


class Part(NamedTuple):
    """Consecutive shards of a model: sorted words with counts, and the filters end to end."""

    shift: int
    first: int
    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray

    def shard(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys belong here, and their shards."""
        shard = (keys >> np.uint64(self.shift)).astype(np.int64) - self.first
        own = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        return own, shard[own]

    def word_counts(self, keys: np.ndarray, into: np.ndarray) -> None:
        own, _ = self.shard(keys)
        if len(self.words) and len(own):
            found = np.minimum(np.searchsorted(self.words, keys[own]), len(self.words) - 1)
            into[own] = np.where(self.words[found] == keys[own], self.counts[found], 0)

    def pair_levels(self, keys: np.ndarray, into: np.ndarray) -> None:
        """The number of levels found for each key; 0 for one never seen."""
        alive, shard = self.shard(keys)
        alive, shard = alive[self.sizes[shard] > 0], shard[self.sizes[shard] > 0]
        level = 0
        while len(alive):
            hit = np.ones(len(alive), bool)
            for place in _places(keys[alive], level, self.sizes[shard]):
                place = place.astype(np.int64) + self.starts[shard]
                hit &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
            alive, shard, level = alive[hit], shard[hit], level + 1
            into[alive] = level


def train(docs: DataFrame) -> tuple[DataFrame, int]:
    """The shards of a model of these texts, written to shared storage, and their number."""
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "language")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    log_shards = max(1, math.ceil(math.log2(size / SHARD_BYTES + 1)))
    shift = np.uint64(64 - log_shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Tokens] = []

        def flush() -> pa.RecordBatch:
            rows = []
            for pair in (False, True):
                keys = np.concatenate([combine(t.before, t.word) if pair else mix(t.word) for t in waiting])
                keys, counts = _sum_equal(keys, np.ones(len(keys), np.int64))
                shard = (keys >> shift).astype(np.int64)
                cuts = np.flatnonzero(np.diff(shard, prepend=-1))
                rows += [(int(shard[a]), pair, keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, [*cuts[1:], len(keys)])]
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                                              names=["shard", "pair", "keys", "counts"])

        for batch in batches:
            for part in pieces(batch, "text"):
                waiting.append(tokens(Texts(part.column("text"))))
                if sum(len(t.word) for t in waiting) >= FLUSH_TOKENS:
                    yield flush()
        if waiting:
            yield flush()

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        def merged(pair: bool) -> tuple[np.ndarray, np.ndarray]:
            rows = shard[shard["pair"] == pair]
            return _sum_equal(np.frombuffer(b"".join(rows["keys"]), np.uint64), np.frombuffer(b"".join(rows["counts"]), np.int64))
        words, counts = merged(False)
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "words": [words.tobytes()], "counts": [counts.tobytes()], "n_words": len(words),
                             "n_tokens": int(counts.sum()), "bits": [build_filter(*merged(True)).tobytes()]})

    (docs.select("text").mapInArrow(count, "shard long, pair boolean, keys binary, counts binary").groupBy("shard")
     .applyInPandas(build, "shard long, words binary, counts binary, n_words long, n_tokens long, bits binary").write.parquet(at))
    return spark.read.parquet(at), 1 << log_shards


def load(shards: DataFrame, first: int, last: int, total: int) -> Part:
    """Shards ``first`` to ``last`` (exclusive), at most about MODEL_BYTES, on the driver."""
    rows = shards.where(F.col("shard").between(first, last - 1)).select("shard", "words", "counts", "bits").toArrow()
    order = np.argsort(rows["shard"].to_numpy())
    join = lambda name, kind: np.frombuffer(b"".join(rows[name][int(i)].as_buffer() for i in order), kind)
    sizes = np.zeros(last - first, np.int64)
    sizes[rows["shard"].to_numpy() - first] = [8 * len(x.as_buffer()) for x in rows["bits"]]
    counts = join("counts", np.int64)
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))  # as small as the largest count allows
    return Part(64 - int(math.log2(total)), first, join("words", np.uint64), counts, np.cumsum(sizes) - sizes, sizes, join("bits", np.uint8))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of each text under a model of the texts that ``training`` selects.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (words alone, smoothed by adding FLOOR) and score (each word after
    the one before, smoothed towards the words alone). Letters A to Z count as lower case. A null
    text is empty and has its end alone. With no training text every score is 0. Other columns
    are not read, except by ``training``.
    """
    spark = docs.sparkSession
    shards, total = train(docs.where(training))
    n_tokens, n_words, size = shards.agg(F.sum("n_tokens"), F.sum("n_words"), F.sum(F.length("words") + F.length("counts") + F.length("bits"))).first()
    n_tokens, n_words = n_tokens or 0, n_words or 0
    parts = min(total, math.ceil((size or 1) / MODEL_BYTES))

    def look_up(known, seen: bool, part: pa.RecordBatch, texts: Texts) -> tuple[Tokens, np.ndarray, np.ndarray]:
        found = tokens(texts)
        read = lambda name, kind: np.frombuffer(b"".join(part.column(name).to_pylist()), kind).copy()
        counts = read("counts", np.int64) if seen else np.zeros(len(found.word), np.int64)
        levels = read("levels", np.uint8) if seen else np.zeros(len(found.word), np.uint8)
        known.value.word_counts(mix(found.word), counts)
        known.value.pair_levels(combine(found.before, found.word), levels)
        return found, counts, levels

    def scores(found: Tokens, counts: np.ndarray, levels: np.ndarray, rows: int) -> list[pa.Array]:
        alone = (counts + FLOOR) / (n_tokens + FLOOR * (n_words + 1))
        context = np.roll(counts, 1)
        context[np.flatnonzero(found.before == END)] = np.max(counts[found.word == END], initial=0)
        middle = np.where(levels > 0, (3.0 * 2.0 ** levels / 2 - 1) / 2, 0)  # of 2**(levels-1) to 2**levels - 1
        pair = np.minimum(middle, np.minimum(counts, context))
        chance = (pair + SMOOTHING * alone) / (context + SMOOTHING)
        per_row = lambda weights: np.bincount(found.row, weights, minlength=rows)
        return [pa.array(x) for x in (per_row(None), per_row(counts > 0).astype(np.int64), np.full(rows, n_tokens), per_row(np.log10(alone)), per_row(np.log10(chance)))]

    read = docs.select("doc_id", "text")
    for turn in range(parts):
        known = spark.sparkContext.broadcast(load(shards, turn * total // parts, (turn + 1) * total // parts, total))
        state = ["counts", "levels"] if turn else []
        if turn == parts - 1:
            fields = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double").fields
            last = lambda part, texts, known=known, seen=bool(turn): scores(*look_up(known, seen, part, texts), texts.rows)
            return map_texts(read, ["doc_id", *state], fields, last).drop(*state)

        def learn(part: pa.RecordBatch, texts: Texts, known=known, seen=bool(turn)) -> list[pa.Array]:
            found, counts, levels = look_up(known, seen, part, texts)
            cuts = np.searchsorted(found.row, np.arange(texts.rows + 1))
            return [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (counts, levels)]

        at = new_location(spark, "language")
        fields = [StructField("new_counts", BinaryType()), StructField("new_levels", BinaryType())]
        map_texts(read, ["doc_id", "text", *state], fields, learn).drop(*state).withColumnsRenamed({"new_counts": "counts", "new_levels": "levels"}).write.parquet(at)
        read = spark.read.parquet(at)
    raise AssertionError("a model has at least one part")
