"""Compression of vectors to one byte a part, by codebooks that are fitted to all of them.

Components become whole numbers, so every result is exact and reruns agree. A codebook is
searched through a GNAT, a tree of its entries: a node has split points, every other entry lies
below the nearest one, and each split point stores how near and how far the entries below each
split point are from it. A query's distances to the split points then rule out whole subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

SPLITS = 16
QUERIES = 8192

# Roots of whole numbers and their sums are off by less than this share.
_UP = 1 + 2.0 ** -48


def squared_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered vectors, a row for each query."""
    largest = max(np.abs(queries).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * float(largest) ** 2 * queries.shape[1] < 2.0 ** 53:
        # Doubles hold every number that occurs, and multiply far faster.
        queries, entries = queries.astype(np.float64), entries.astype(np.float64)
    cross = queries @ entries.T
    return ((queries ** 2).sum(1)[:, None] - 2 * cross + (entries ** 2).sum(1)).astype(np.int64)


@dataclass
class Best:
    """The nearest entry found so far for each query."""

    distance: np.ndarray
    entry: np.ndarray

    def offer(self, rows: np.ndarray, distance: np.ndarray, entry: np.ndarray) -> None:
        """Of equally near entries the one with the lower number stays."""
        old, kept = self.distance[rows], self.entry[rows]
        better = (distance < old) | (distance == old) & (entry < kept)
        self.distance[rows[better]], self.entry[rows[better]] = distance[better], entry[better]


class Tree:
    """Search tree of the entries with the given numbers, in ascending order."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        chosen = self._far_apart(entries[numbers]) if len(numbers) > SPLITS else np.arange(len(numbers))
        self.numbers = numbers[chosen]
        self.splits = entries[self.numbers]
        rest = np.delete(numbers, chosen)
        self.below: list[tuple[int, Tree, np.ndarray, np.ndarray]] = []
        if len(rest):
            distance = squared_distances(entries[rest], self.splits)
            home = distance.argmin(1)
            for child in np.unique(home):
                inside = np.sqrt(distance[home == child])
                subtree = Tree(entries, rest[home == child])
                self.below.append((child, subtree, inside.min(0) / _UP, inside.max(0) * _UP))

    @staticmethod
    def _far_apart(points: np.ndarray) -> np.ndarray:
        """Split points, each the one farthest from those before it."""
        chosen, nearest = [0], squared_distances(points, points[:1])[:, 0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1:]])[:, 0])
        return np.unique(chosen)

    def search(self, queries: np.ndarray, rows: np.ndarray, best: Best) -> None:
        distance = squared_distances(queries[rows], self.splits)
        nearest = distance.argmin(1)
        best.offer(rows, distance[np.arange(len(rows)), nearest], self.numbers[nearest])
        if not self.below:
            return
        away = np.sqrt(distance)
        # First where each query is at home, so that most other subtrees are then too far away.
        for at_home in (True, False):
            for child, subtree, low, high in self.below:
                some = np.flatnonzero((nearest == child) == at_home)
                reach = np.sqrt(best.distance[rows[some]])[:, None]
                far = (low > (away[some] + reach) * _UP) | ((high + reach) * _UP < away[some])
                some = some[~far.any(1)]
                if len(some):
                    subtree.search(queries, rows[some], best)


def nearest_entries(tree: Tree, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest entry of each query; of equals, the first."""
    best = Best(np.full(len(queries), np.iinfo(np.int64).max), np.zeros(len(queries), np.int64))
    for start in range(0, len(queries), QUERIES):
        tree.search(queries, np.arange(start, min(start + QUERIES, len(queries))), best)
    return best.entry, best.distance


class Codebooks:
    """One codebook for each part of the vectors: ``entries[part]`` has a row for each entry."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale
        self.width = entries.shape[0] * entries.shape[2]

    def codes(self, vectors: pa.Array, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's parts in whole numbers, and their nearest entries and squared distances."""
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        parts = np.floor(flat * self.scale).astype(np.int64).reshape(len(vectors), len(trees), -1)
        found = [nearest_entries(tree, parts[:, i]) for i, tree in enumerate(trees)]
        return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def comparable(vectors: DataFrame, vector: str, scale: int, width: int = 0) -> DataFrame:
    """The rows whose vector is whole: of finite components whose distances fit into 64 bits."""
    # Up to 2000 components below 2**25 have squared distances below 2**63.
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float(2 ** 25 // scale))))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) == width if width else F.size(vector) > 0) & sound)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                  key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks after some rounds of k-means over all vectors; None if there are none.

    Components are multiplied by ``scale`` and rounded down. The first entries are the parts of
    the vectors with the smallest keys (of equal keys, the smaller vector first; null keys last).
    Only vectors of the commonest length count.
    A round assigns every part to its nearest entry, then moves each entry to the mean of its
    parts, rounded down. An entry without parts stays. What reaches the driver in a round are
    the sums of the entries, whatever the number of vectors.
    """
    lengths = comparable(vectors, vector, scale).groupBy(F.size(vector).alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), "width").first()
    if usual is None:
        return None
    if usual.width % parts:
        raise ValueError(f"vectors of {usual.width} components can't be cut into {parts} equal parts")
    rows = comparable(vectors, vector, scale, usual.width).select(key, vector)
    start = [r[1] for r in rows.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()]
    whole = np.floor(np.array(start, np.float64) * scale).astype(np.int64)
    books = Codebooks(whole.reshape(len(start), parts, -1).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        books = Codebooks(_moved(rows.select(vector), books), scale)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round."""
    n_parts, n_entries, size = books.entries.shape
    trees = [Tree(entries) for entries in books.entries]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, size + 1), np.int64)  # The last place counts.
        for batch in batches:
            parts, codes, _ = books.codes(batch.column(0), trees)
            slots = (codes + np.arange(n_parts) * n_entries).reshape(-1)
            order = np.argsort(slots, kind="stable")
            used, begin = np.unique(slots[order], return_index=True)
            if len(used):
                total[used, :size] += np.add.reduceat(parts.reshape(-1, size)[order], begin)
                total[used, size] += np.diff(begin, append=len(slots))
        used = np.flatnonzero(total[:, size])
        places = (used[:, None] * (size + 1) + np.arange(size + 1)).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[used].reshape(-1))], names=["place", "total"])

    sums = rows.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((n_parts * n_entries, size + 1), np.int64)
    total.reshape(-1)[sums["place"].to_numpy()] = sums["total"].to_numpy()
    count = total[:, size:]
    moved = np.where(count > 0, total[:, :size] // np.maximum(count, 1), books.entries.reshape(-1, size))
    return moved.reshape(books.entries.shape)


def encode_vectors(vectors: DataFrame, books: Codebooks, keep: list[str], vector: str = "embedding") -> DataFrame:
    """The columns ``keep``, then ``code`` (a byte a part) and ``error``, the squared distances summed over the parts.

    Vectors that are null, hold a null, infinite or not a number, are of another length than
    the codebooks' or reach 2**25 when scaled have no row. Repeated rows are coded each on its own.
    """
    if books.entries.shape[1] > 256:
        raise ValueError("a byte can't number more than 256 entries")
    trees = [Tree(entries) for entries in books.entries]
    result = StructType([*(vectors.schema[c] for c in keep), StructField("code", BinaryType()), StructField("error", LongType())])
    names = result.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, distance = books.codes(batch.column(len(keep)), trees)
            made = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(distance.sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=names)

    rows = comparable(vectors, vector, books.scale, books.width)
    return rows.select(*keep, F.col(vector).alias("vector")).mapInArrow(encode, result)


def decode_vectors(codes: pa.Array, books: Codebooks) -> np.ndarray:
    """The vectors that codes stand for."""
    numbers = np.frombuffer(pc.binary_join(pa.array([codes.to_pylist()]), b"")[0].as_py(), np.uint8).reshape(len(codes), -1)
    return np.concatenate([books.entries[i][numbers[:, i]] for i in range(numbers.shape[1])], 1) / books.scale
