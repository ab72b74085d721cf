"""Vector codes against k-means without a tree, in whole Python numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pesaflow.llm import vectors


def plain(rows: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks from the definition."""
    size = len(next(iter(rows.values()))) // parts
    cut = {k: [v[i * size:(i + 1) * size] for i in range(parts)] for k, v in rows.items()}
    books = [[cut[k][i] for k in sorted(rows)[:entries]] for i in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda: {k: [min((far(v[i], e), n) for n, e in enumerate(books[i])) for i in range(parts)] for k, v in cut.items()}
    for _ in range(rounds):
        found = assign()
        for i in range(parts):
            for n in range(len(books[i])):
                own = [cut[k][i] for k in rows if found[k][i][1] == n]
                books[i][n] = [sum(c) // len(own) for c in zip(*own)] if own else books[i][n]
    return {k: (bytes(n for _, n in v), sum(d for d, _ in v)) for k, v in assign().items()}, books


@pytest.mark.parametrize("entries", [256, 40, 3])
def test_codes_equal_plain_k_means(spark, entries):
    rng = np.random.default_rng(entries)
    kept = {i: [float(x) for x in row] for i, row in enumerate(np.concatenate([
        rng.normal(0, 0.2, (320, 12)), rng.integers(-2, 3, (80, 12)) / 1024, np.zeros((20, 12)), rng.normal(0, 3000, (3, 12))]).astype(np.float32))}
    odd = [None, [], [0.5] * 11, [0.5] * 13, [0.5] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [-3e38] * 12]
    table = [(i, v, "x") for i, v in kept.items()] + [(-1 - i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(table, "vec_id bigint, embedding array<float>, code string").repartition(5)
    books = vectors.fit_codebooks(frame, parts=3, entries=entries)
    want, want_books = plain({i: [int(np.floor(x * 1024)) for x in v] for i, v in kept.items()}, 3, entries, 4)
    assert books.entries.tolist() == want_books
    rows = vectors.encode_vectors(frame, books, ["vec_id"]).collect()
    assert len(rows) == len(kept) and {r.vec_id: (bytes(r.code), r.error) for r in rows} == want
    back = vectors.decode_vectors(pa.array([bytes(r.code) for r in rows]), books)
    for row, vector in zip(rows, back):
        lost = (np.floor(np.array(kept[row.vec_id]) * 1024) - vector * 1024) ** 2
        assert lost.sum() == row.error


def test_search_is_exact_for_ties_and_large_numbers():
    rng = np.random.default_rng(1)
    for high in (2, 5, 1 << 10, 1 << 28):
        entries = rng.integers(-high, high, (256, 4))
        entries[200:220] = entries[:20]
        queries = rng.integers(-high, high, (3000, 4))
        number, distance = vectors.nearest_entries(vectors.Tree(entries), queries)
        every = ((queries[:, None] - entries) ** 2).sum(2)
        assert (number == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_vectors_of_another_length_and_empty_tables(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (None, [3.0, 4.0]), (1, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    books = vectors.fit_codebooks(frame, parts=2)
    assert books.entries.tolist() == [[[1024], [1024], [3072]], [[2048], [2048], [4096]]]
    found = sorted((r.vec_id or 0, bytes(r.code), r.error) for r in vectors.encode_vectors(frame, books, ["vec_id"]).collect())
    assert found == [(0, b"\x02\x02", 0), (1, b"\0\0", 0), (1, b"\0\0", 0)]
    assert vectors.fit_codebooks(frame.limit(0)) is None
    with pytest.raises(ValueError):
        vectors.fit_codebooks(frame, parts=4)
