"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

A text is tokenized whole by both: A, a byte-level vocabulary given as ranks, and B, a
SentencePiece model. Where both end a token and both go on with a token that begins with a
space, the text is cut. The windows between such anchors are short and recur all the time, so
each distinct window is aligned once a block and then looked up by its token ids.

Documents lie in blocks, one row each: the aligned windows, every document as a sequence of
window numbers, and the distinct id pairs that it links. Only these pairs are shuffled to count
them over the corpus, and each block gets back the counts of its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pesaflow.llm.text import pieces
from pesaflow.llm.tokens import default_path, tokenizer
from pesaflow.session import new_location

# A block ends with the piece of text that reaches either bound.
BLOCK_WINDOWS = 1 << 21
BLOCK_DISTINCT = 1 << 18

OF_B = np.uint32(1 << 31)  # Marks the ids of B among those of A.
_loaded: dict = {}


class Vocabulary:
    """Bytes of every token of a tokenizer."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens], bool)


def encoders(a_path: str, b_path: str) -> tuple:
    """Both tokenizers and their vocabularies, loaded once a worker."""
    if (a_path, b_path) not in _loaded:
        from sentencepiece import SentencePieceProcessor

        a, b = tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
        names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        of_b = [bytes([int(name[3:-1], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        of_a = [a.decode_single_token_bytes(i) for i in range(a.max_token_value)]
        _loaded[a_path, b_path] = a, b, Vocabulary(of_a), Vocabulary(of_b)
    return _loaded[a_path, b_path]


def packed(values: np.ndarray) -> bytes:
    """Compressed, as blocks pass through Spark several times: the size and then the data."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in order. Sorting is far faster here than numpy's own unique()."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def interleave(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Runs of A's ids, each followed by B's run of the same number, marked as B's."""
    both = np.empty(len(a) + len(b), np.uint32)
    both[runs(np.cumsum(size_b) - size_b + np.cumsum(size_a) - size_a, size_a)] = a
    both[runs(np.cumsum(size_b) - size_b + np.cumsum(size_a), size_b)] = b | OF_B
    return both


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both in each group, given where every token ends."""
    last_a = np.flatnonzero(b[np.searchsorted(b, a)] == a)
    last_b = np.searchsorted(b, a[last_a])
    return np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)


def group_links(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of aligned ids: each group's links as its number, the id pair (A's in the upper half), and how often it occurs."""
    is_b = ids >= OF_B
    group = np.cumsum(~is_b & np.append(True, is_b[:-1])) - 1
    each = []
    for side in (~is_b, is_b):
        keys, times = np.unique(group[side] << 32 | (ids[side] & ~OF_B), return_counts=True)
        each.append((keys >> 32, keys & 0xFFFFFFFF, times))
    (of_a, a, times_a), (of_b, b, times_b) = each
    size_b = np.bincount(of_b)
    partners = size_b[of_a]
    right = runs((np.cumsum(size_b) - size_b)[of_a], partners)
    return np.repeat(of_a, partners), np.repeat(a, partners) << 32 | b[right], np.repeat(times_a, partners) * times_b[right]


class Block:
    """Documents in a row as sequences of windows, and each distinct window once, aligned.

    An aligned window holds its groups in turn, each as A's ids and then B's.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary, most_windows: int = BLOCK_WINDOWS):
        self.a, self.b, self.most_windows = a, b, most_windows
        self.numbers: dict[bytes, int] = {}
        self.docs: list[tuple] = []
        self.aligned: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.sequence: list[np.ndarray] = []
        self.n_windows = 0

    def full(self) -> bool:
        return self.n_windows >= self.most_windows or len(self.numbers) >= BLOCK_DISTINCT

    def add(self, doc_ids: list, of_a: list[np.ndarray], of_b: list[list[int]]) -> None:
        """Cut documents, given as the ids of both tokenizers, at their anchors."""
        a, b = np.concatenate(of_a), np.fromiter(chain.from_iterable(of_b), np.uint32)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        starts_a, starts_b = ends_a - self.a.lengths[a], ends_b - self.b.lengths[b]
        marks = np.zeros(len(a) and ends_a[-1], np.int8)
        marks[starts_a[self.a.spaced[a]]] = 1
        marks[starts_b[self.b.spaced[b]]] += 1
        first_a, first_b = np.flatnonzero(marks[starts_a] == 2), np.flatnonzero(marks[starts_b] == 2)
        size_a, size_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))

        known = len(self.numbers)
        keys, cuts = interleave(a, size_a, b, size_b).tobytes(), [0, *(4 * np.cumsum(size_a + size_b)).tolist()]
        numbers, number_of = self.numbers, self.numbers.setdefault
        found = np.array([number_of(keys[s:e], len(numbers)) for s, e in zip(cuts, cuts[1:])], np.int32)
        new, at = np.unique(found, return_index=True)
        at = at[new >= known]
        if len(at):
            in_a, in_b = runs(first_a[at], size_a[at]), runs(first_b[at], size_b[at])
            groups = group_sizes(np.cumsum(self.a.lengths[a[in_a]]), np.cumsum(self.b.lengths[b[in_b]]))
            self.aligned.append(interleave(a[in_a], groups[0], b[in_b], groups[1]))
            self.sizes.append(size_a[at] + size_b[at])

        last = np.searchsorted(first_a, np.cumsum([len(ids) for ids in of_a]))
        self.docs += zip(doc_ids, map(len, of_a), map(len, of_b), np.diff(last, prepend=0).tolist())
        self.sequence.append(found)
        self.n_windows += len(found)

    def row(self, number: int) -> dict:
        """The block as one row; its pairs come with the number of documents that hold them."""
        empty = np.zeros(0, np.int64)
        sequence, sizes = np.concatenate([empty, *self.sequence]), np.concatenate([empty, *self.sizes])
        aligned = np.concatenate([np.zeros(0, np.uint32), *self.aligned])
        window, pair, _ = window_links(aligned, sizes)
        pairs, pair = np.unique(pair, return_inverse=True)
        n_pairs = np.bincount(window, minlength=len(sizes))
        doc = np.repeat(np.arange(len(self.docs)), [d[3] for d in self.docs])
        doc, held = np.divmod(distinct(doc * (len(sizes) + 1) + sequence), len(sizes) + 1)
        linked = pair[runs((np.cumsum(n_pairs) - n_pairs)[held], n_pairs[held])]
        linked = distinct(np.repeat(doc, n_pairs[held]) * (len(pairs) + 1) + linked) % (len(pairs) + 1)
        counts = np.bincount(linked, minlength=len(pairs))
        return {"block": number, "docs": [dict(zip(("id", "n_a", "n_b", "n_windows"), d)) for d in self.docs],
                "sequence": packed(sequence.astype(np.int32)), "aligned": packed(aligned), "sizes": packed(sizes.astype(np.int32)),
                "pairs": [{"pair": p, "docs": n} for p, n in zip(pairs.tolist(), counts.tolist())]}


def window_links(aligned: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each window: its number, the id pair and how often it occurs, by window."""
    if not len(aligned):
        return (np.zeros(0, np.int64),) * 3
    group, pair, times = group_links(aligned)
    return np.searchsorted(np.cumsum(sums(starts_group(aligned), sizes)), group, side="right"), pair, times


def starts_group(aligned: np.ndarray) -> np.ndarray:
    is_b = aligned >= OF_B
    return ~is_b & np.append(True, is_b)[:-1]


def window_texts(aligned: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each window's groups as text, the last one with its semicolon."""
    is_b = aligned >= OF_B
    next_b = np.append(is_b, False)[1:]
    after = pa.DictionaryArray.from_arrays(np.where(is_b == next_b, 0, np.where(is_b, 2, 1)).astype(np.int8), [",", "|", ";"])
    tokens = pc.binary_join_element_wise(pa.array(aligned & ~OF_B).cast(pa.string()), after.cast(pa.string()), "")
    return pc.binary_join(pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), tokens), "")


def block_type(id_type: pa.DataType) -> pa.Schema:
    docs = pa.struct([("id", id_type), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_windows", pa.int64())])
    return pa.schema([("block", pa.int64()), ("docs", pa.list_(docs)), *((name, pa.binary()) for name in ("sequence", "aligned", "sizes")),
                      ("pairs", pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())])))])


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Token groups of each document, and how usual the pairs that they link are in the corpus.

    One row per document: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of a token of
    A and one of B in the same group), n_best (links whose id pair is in as many documents as
    any pair of the same A id), count_sum (over the links, documents that hold their pair) and
    groups, as ``a1,a2|b1;a3|b2,b3`` in ids.

    Special tokens' strings are plain text. A text that is null or empty, or that either
    tokenizer doesn't give back byte for byte, has no tokens: its counts are 0, its groups ''.
    Rows that repeat a doc_id count as documents of their own. Other columns are not read.
    ``block_windows`` bounds a block's memory and has no effect on the result.
    """
    a_path = a_path or default_path()
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "alignment")
    doc_id = docs.schema["doc_id"]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, of_a, of_b = encoders(a_path, b_path)
        none = np.zeros(0, np.uint32)
        number, block, schema = TaskContext.get().partitionId() << 32, Block(of_a, of_b, block_windows), None
        for batch in batches:
            schema = schema or block_type(batch.column("doc_id").type)
            for part in pieces(batch, "text"):
                texts = part.column("text").fill_null("").to_pylist()
                left = [a.encode_to_numpy(" " + text, disallowed_special=()) if text else none for text in texts]
                right = b.encode(texts, num_threads=1)
                for i, text in enumerate(texts):
                    whole = (" " + text).encode()
                    # A's tokens are the text's own bytes, so their length tells whether any are missing.
                    if text and (of_a.lengths[left[i]].sum() != len(whole) or b"".join(map(of_b.tokens.__getitem__, right[i])) != whole):
                        left[i], right[i] = none, []
                block.add(part.column("doc_id").to_pylist(), left, right)
                if block.full():
                    yield pa.RecordBatch.from_pylist([block.row(number)], schema=schema)
                    number, block = number + 1, Block(of_a, of_b, block_windows)
        if block.docs:
            yield pa.RecordBatch.from_pylist([block.row(number)], schema=schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            sequence, aligned, sizes = (unpacked(row.column(name)[0].as_py(), kind) for name, kind in
                                        (("sequence", np.int32), ("aligned", np.uint32), ("sizes", np.int32)))
            counts = row.column("counts").flatten()
            pairs = counts.field("pair").to_numpy()
            order = np.argsort(pairs)
            window, pair, times = window_links(aligned, sizes)
            place = order[np.searchsorted(pairs, pair, sorter=order)]
            n_pairs = np.bincount(window, minlength=len(sizes))
            best = counts.field("best").to_numpy(zero_copy_only=False)[place]
            of_window = [sums(starts_group(aligned), sizes),
                         *(sums(v, n_pairs) for v in (times, times * best, times * counts.field("n").to_numpy()[place]))]
            found, texts = row.column("docs").flatten(), window_texts(aligned, sizes)
            n_windows = found.field("n_windows").to_numpy()
            columns = [found.field(name) for name in ("id", "n_a", "n_b")] + [pa.array(sums(v[sequence], n_windows)) for v in of_window]
            ends = np.append(0, np.cumsum(n_windows))
            start = 0
            while start < len(found):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + (1 << 18), side="right")) - 1)
                taken = texts.take(pa.array(sequence[ends[start]:ends[stop]]))
                joined = pc.binary_join(pa.ListArray.from_arrays((ends[start:stop + 1] - ends[start]).astype(np.int32), taken), "")
                yield pa.RecordBatch.from_arrays([*(c.slice(start, stop - start) for c in columns), pc.utf8_slice_codeunits(joined, 0, -1)], names=names)
                start = stop

    stored = (f"block bigint, docs array<struct<id: {doc_id.dataType.simpleString()}, n_a: bigint, n_b: bigint, n_windows: bigint>>, "
              "sequence binary, aligned binary, sizes binary, pairs array<struct<pair: bigint, docs: bigint>>")
    result = StructType([doc_id, *(StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                         StructField("groups", StringType())])
    names = result.names
    # Blocks are large. Parquet counts rows, so one a row group keeps its writer and reader from holding a hundred or more at once.
    (docs.select("doc_id", "text").mapInArrow(tokenize, stored)
     .write.options(**{"compression": "zstd", "parquet.block.row.count.limit": "1"}).parquet(at))
    blocks = spark.read.schema(stored).parquet(at)
    asked = blocks.select("block", F.inline("pairs"))
    # An id of A has at most as many pairs as B has ids, so no window partition outgrows B's vocabulary.
    counts = (asked.groupBy("pair").agg(F.sum("docs").alias("n"))
              .withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))))
    answers = asked.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "n", "best")).alias("counts"))
    return blocks.drop("pairs").join(answers, "block", "left").withColumn("counts", F.coalesce("counts", F.array())).mapInArrow(score, result)
