"""Text quality by a generalised additive model with pairwise interactions.

A text becomes some thirty measures, and each measure a bin number. The model has a value for
every bin, and for every pair of bins of the few pairs of measures that tell more together. It
is learned by cyclic boosting: measure after measure, a small tree is fitted to what the model
still gets wrong and added to the measure's table. A score is the sum of what the tables say.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from pesaflow.llm.text import SPACE, Texts, combine, map_texts

MEASURES = (
    "words", "word length", "longest word", "lines", "words a line", "capitals", "digits", "white space", "symbols",
    "bars", "sentence ends", "commas", "exclamation marks", "other marks", "non-ascii", "control characters",
    "capital words", "capitalised words", "words with marks inside", "words with digits", "words that end a sentence",
    "same word again", "distinct words", "repeated phrases", "repeated lines", "open lines", "commonest word",
)


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER, _LOWER, _DIGIT = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("abcdefghijklmnopqrstuvwxyz"), _bytes("0123456789")
_ENDS, _HIGH = _bytes(".!?"), np.arange(256) > 127
_CONTROL = (np.arange(256) < 32) & ~SPACE
_OTHER = ~(_UPPER | _LOWER | _DIGIT | SPACE | _HIGH | _CONTROL)
_MARK = _OTHER & ~_bytes(".,;:!?'\"-()")


def measures(texts: Texts) -> np.ndarray:
    """A row of MEASURES for each text; shares are of its bytes, words or lines. An empty text has zeros."""
    data, (starts, ends), rows = texts.data, texts.words, texts.word_rows
    n_bytes, n_words = np.diff(texts.bounds), texts.per_row(rows)
    hashes = texts.word_hashes(lower=True)
    running = lambda table: np.append(0, np.cumsum(table[data]))
    share = lambda part, whole: part / np.maximum(whole, 1)
    in_text = lambda sums: share(sums[texts.bounds[1:]] - sums[texts.bounds[:-1]], n_bytes)
    in_word = lambda sums: sums[ends] - sums[starts]
    of_words = lambda mask: share(texts.per_row(rows[mask]), n_words)

    upper, digits, marks = running(_UPPER), running(_DIGIT), running(_MARK)
    length = ends - starts
    n_upper = in_word(upper)
    capital = (n_upper > 1) & (n_upper == in_word(running(_UPPER | _LOWER)))
    ended = _ENDS[data[ends - 1]]
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))[:len(rows)]

    def times(keys: np.ndarray) -> np.ndarray:
        """How often each key occurs."""
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[place]

    of_row = rows.astype(np.uint64)
    often = times(combine(of_row, hashes))
    distinct = np.bincount(rows, 1 / often, minlength=texts.rows)
    commonest, longest = np.zeros(texts.rows), np.zeros(texts.rows)
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[:len(rows)])
    if len(first):
        commonest[rows[first]], longest[rows[first]] = np.maximum.reduceat(often, first), np.maximum.reduceat(length, first)
    phrase = np.flatnonzero(rows[2:] == rows[:-2])
    repeated = phrase[times(combine(of_row[phrase], hashes[phrase], hashes[phrase + 1], hashes[phrase + 2])) > 1]

    line_starts, line_ends = texts.spans(data != ord("\n"))
    before, after = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = after > before
    line_starts, line_ends, after = line_starts[full], line_ends[full], after[full]
    line_rows = texts.row_of(line_starts)
    n_lines = texts.per_row(line_rows)
    same_line = times(combine(line_rows.astype(np.uint64), texts.hashes(line_starts, line_ends, texts.sums()))) > 1
    of_lines = lambda mask: share(texts.per_row(line_rows[mask]), n_lines)

    return np.stack([
        n_words, share(texts.per_row(rows, length), n_words), longest, n_lines, share(n_words, n_lines),
        in_text(upper), in_text(digits), in_text(running(SPACE)), in_text(marks), in_text(running(_bytes("|"))),
        in_text(running(_ENDS)), in_text(running(_bytes(","))), in_text(running(_bytes("!"))), in_text(running(_OTHER)), in_text(running(_HIGH)),
        in_text(running(_CONTROL)), of_words(capital), of_words(_UPPER[data[starts]]), of_words(in_word(marks) > 0), of_words(in_word(digits) > 0),
        of_words(ended), of_words(again), share(distinct, n_words), share(texts.per_row(rows[repeated]), n_words), of_lines(same_line),
        of_lines(~ended[after - 1]), share(commonest, n_words)], 1)


@dataclass(frozen=True)
class Learning:
    """How tables are boosted."""

    bins: int = 64
    rounds: int = 150
    rate: float = 0.1
    least_rows: int = 20
    smoothing: float = 1.0
    pairs: int = 8
    pair_bins: int = 8


@dataclass
class Model:
    """Bounds of every measure's bins and the tables of single measures and of pairs."""

    start: float
    bounds: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_bounds: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        total = np.full(len(values), self.start)
        for column, (bounds, table) in enumerate(zip(self.bounds, self.tables)):
            total += table[np.searchsorted(bounds, values[:, column], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_bounds[c], values[:, c], side="right") for c in (a, b))]
        return 1 / (1 + np.exp(-total))


def _bounds(column: np.ndarray, bins: int) -> np.ndarray:
    """Inner bounds of bins with about equally many rows; equal values never part."""
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher"))


def _split(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, how: Learning) -> tuple[float, int]:
    """Gain and place of the best cut of consecutive bins into two; place 0 if none is worth it."""
    s, w, n = np.cumsum(slope), np.cumsum(weight), np.cumsum(count)
    part = lambda s, w: s * s / (w + how.smoothing)
    gain = part(s, w) + part(s[-1] - s, w[-1] - w) - part(s[-1], w[-1])
    gain[(n < how.least_rows) | (n[-1] - n < how.least_rows)] = 0
    best = int(gain.argmax())
    return (float(gain[best]), best + 1) if gain[best] > 1e-9 else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, how: Learning) -> np.ndarray:
    """Steps of a tree of up to four leaves over a measure's bins."""
    edges = [0, len(slope)]
    for _ in range(2):
        cuts = [(edges[i] + _split(slope[edges[i]:edges[i + 1]], weight[edges[i]:edges[i + 1]], count[edges[i]:edges[i + 1]], how)[1])
                for i in range(len(edges) - 1)]
        edges = sorted({*edges, *cuts})
    leaf = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    return (np.bincount(leaf, slope) / (np.bincount(leaf, weight) + how.smoothing))[leaf]


def _grid_tree(slope: np.ndarray, weight: np.ndarray, count: np.ndarray, how: Learning) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree over a grid of bins: one cut along one measure, then one of each side along the other."""
    best = 0.0, np.zeros_like(slope)
    for turn in (False, True):
        s, w, n = (x.T if turn else x for x in (slope, weight, count))
        for row in range(1, len(s)):
            gain, steps = 0.0, np.zeros_like(s)
            for side in (slice(0, row), slice(row, None)):
                found, cut = _split(s[side].sum(0), w[side].sum(0), n[side].sum(0), how)
                gain += found
                for part in (slice(0, cut), slice(cut, None)):
                    steps[side, part] = s[side, part].sum() / (w[side, part].sum() + how.smoothing)
            if gain > best[0]:
                best = gain, steps.T if turn else steps
    return best


def boost(values: np.ndarray, labels: np.ndarray, how: Learning = Learning()) -> Model:
    """Fit a model to rows of measures and their labels, 0 or 1. With a single label it says how usual that is."""
    good = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(float(np.log(good / (1 - good))))
    if not 0 < labels.sum() < len(labels):
        return model
    columns = range(values.shape[1])
    place = lambda bounds: [np.searchsorted(bounds[c], values[:, c], side="right") for c in columns]
    model.bounds = [_bounds(values[:, c], how.bins) for c in columns]
    model.pair_bounds = [_bounds(values[:, c], how.pair_bins) for c in columns]
    bins, coarse = place(model.bounds), place(model.pair_bounds)
    model.tables = [np.zeros(len(b) + 1) for b in model.bounds]
    total = np.full(len(labels), model.start)

    def wrong(at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """What the model misses in each bin, how firmly it can be moved, and the bin's rows."""
        said = 1 / (1 + np.exp(-total))
        return (np.bincount(at, labels - said, size), np.bincount(at, said * (1 - said), size), np.bincount(at, minlength=size))

    for _ in range(how.rounds):
        for c in columns:
            step = how.rate * _tree(*wrong(bins[c], len(model.tables[c])), how)
            model.tables[c] += step
            total += step[bins[c]]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.pair_bounds[a]) + 1, len(model.pair_bounds[b]) + 1
        return coarse[a] * shape[1] + coarse[b], shape

    def misses(at: np.ndarray, shape: tuple[int, int]) -> list[np.ndarray]:
        return [x.reshape(shape) for x in wrong(at, shape[0] * shape[1])]

    gains = {(a, b): _grid_tree(*misses(*grid(a, b)), how)[0] for a, b in combinations(columns, 2)}
    chosen = {pair: grid(*pair) for pair in sorted(gains, key=gains.get, reverse=True)[:how.pairs] if gains[pair] > 0}
    model.pairs = {pair: np.zeros(shape) for pair, (_, shape) in chosen.items()}
    for _ in range(how.rounds // 3):
        for pair, (at, shape) in chosen.items():
            step = how.rate * _grid_tree(*misses(at, shape), how)[1]
            model.pairs[pair] += step
            total += step.reshape(-1)[at]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 100_000, how: Learning = Learning()) -> Model:
    """Learn a label, 0 or 1, from the texts of the documents that ``labels`` (doc_id, label) names.

    About ``most_rows`` labelled documents are used, chosen by a hash of their ids, so the
    model is fitted in the memory of the driver whatever the size of the corpus. Null labels
    and ids are left out; a document with both labels counts as 0.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Bounded by most_rows, so that only texts with labels leave the scan.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.xxhash64("doc_id", "text").alias("row"), "label", "text")
    fields = [StructField(f"m{i}", DoubleType()) for i in range(len(MEASURES))]
    table = map_texts(chosen, ["row", "label"], fields, lambda _, texts: [pa.array(c.astype(float)) for c in measures(texts).T]).toArrow()
    # In a fixed order, so that sums and thereby scores don't depend on how the rows arrived.
    order = np.argsort(table["row"].to_numpy(), kind="stable")
    values = np.stack([table[f.name].to_numpy() for f in fields], 1)[order]
    return boost(values, table["label"].to_numpy().astype(float)[order], how)


def score_quality(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep``, ``doc_id`` if not given, and ``score``: the probability, from 0 to 1, of the label 1.

    Null texts count as empty, and empty ones get a score like any other.
    """
    return map_texts(docs, keep or ["doc_id"], [StructField("score", DoubleType())], lambda _, texts: [pa.array(model.score(measures(texts)))])
