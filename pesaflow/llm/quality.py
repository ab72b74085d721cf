"""Line-first cleaning: rules judge every line, failing lines go, and a document that
loses too much of its text is rejected.

A line fails when it
  - is short and does not end like a sentence (headings, buttons),
  - separates short items with bars (navigation),
  - is stuffed with symbols,
  - shouts: mostly capitals, word after word,
  - says the same word again and again, or
  - repeats an earlier line of the document (boilerplate).

Every rule reads counts over byte ranges, so no line costs a Python call; texts are only
put together again where lines were removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from pesaflow.llm.text import SPACE, Texts, combine, map_texts

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
# Characters that may end a sentence or what is quoted or bracketed in it, in several scripts.
CLOSING = ".!?:;\"')]…”’»›。．！？：；）」』】〉》؟۔։।॥።၊။។"


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the verdict on a document."""

    short_words: int = 4
    bars_per_word: float = 0.2
    symbols_per_word: float = 0.5
    capitals: float = 0.6
    repeated_words: float = 0.5
    lost_text: float = 0.5
    least_words: int = 50
    repeated_windows: float = 0.5


FIELDS = [StructField(n, LongType()) for n in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
FIELDS += [StructField("base_failed", BooleanType()), StructField("lost_chars", LongType()),
           StructField("kept", BooleanType()), StructField("clean_text", StringType())]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared[order[1:]] = same
    later[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def _closed(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is in CLOSING; whole characters of one to three bytes are compared."""
    before = lambda steps: np.where(ends >= steps, data[np.maximum(ends - steps, 0)], 0).astype(np.int64)
    last, second, third = before(1), before(2), before(3)
    # Bytes above 0xBF begin a character; continuations lie between 0x80 and 0xBF.
    code = np.where(last < 0x80, last, np.where(second >= 0xC0, second << 8 | last, third << 16 | second << 8 | last))
    return np.isin(code, [int.from_bytes(c.encode(), "big") for c in CLOSING])


def _running(mask: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums


def judge(texts: Texts, rules: Rules) -> list[pa.Array]:
    """The columns of FIELDS for each text."""
    data, (starts, ends), rows = texts.data, texts.words, texts.word_rows
    sums = texts.sums()
    hashes = texts.hashes(starts, ends, sums)
    points = _running((data & 0xC0) != 0x80)
    symbols = _running(SYMBOLS[data])

    n_words = texts.per_row(rows)
    word_chars = texts.per_row(rows, points[ends] - points[starts])
    n_symbols = symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]]

    repeats = np.zeros(len(starts), bool)
    if len(starts) > 2:
        windows = np.flatnonzero(rows[2:] == rows[:-2])
        found = windows[_again(combine(rows[windows].astype(np.uint64), hashes[windows],
                                       hashes[windows + 1], hashes[windows + 2]))[0]]
        for step in range(3):
            repeats[found + step] = True
    n_repeat_words = texts.per_row(rows[repeats])

    # Lines with at least one word.
    line_starts, line_ends = texts.spans(data != ord("\n"))
    before = np.searchsorted(starts, line_starts)
    after = np.searchsorted(starts, line_ends)
    full = after > before
    line_starts, line_ends, before, after = (x[full] for x in (line_starts, line_ends, before, after))
    line_rows, words = texts.row_of(line_starts), after - before
    earlier = _again(combine(line_rows.astype(np.uint64), texts.hashes(line_starts, line_ends, sums)))[1]
    n_dup_lines = texts.per_row(line_rows[earlier])

    count = lambda sums: sums[line_ends] - sums[line_starts]
    same_word = np.zeros(len(starts), bool)
    same_word[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    same_word = _running(same_word)
    capitals = count(_running((data >= 65) & (data <= 90)))
    letters = capitals + count(_running((data >= 97) & (data <= 122)))
    open_end = ~_closed(data, ends[after - 1])
    failed = ((words < rules.short_words) & open_end
              | (count(_running(data == ord("|"))) > rules.bars_per_word * words)
              | (count(symbols) > rules.symbols_per_word * words)
              | (words >= rules.short_words) & (capitals > rules.capitals * letters)
              | (words >= rules.short_words) & (same_word[after] - same_word[before] > rules.repeated_words * words)
              | earlier)

    chars = points[line_ends] - points[line_starts]
    all_chars = texts.per_row(line_rows, chars)
    lost = texts.per_row(line_rows[failed], chars[failed])
    base_failed = (n_words < rules.least_words) | (n_repeat_words > rules.repeated_windows * n_words)
    kept = ~base_failed & (lost <= rules.lost_text * all_chars)

    whole = data.tobytes()
    clean = [whole[a:b] for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
    for row in np.unique(line_rows[failed]):
        first, last = np.searchsorted(line_rows, [row, row + 1])
        at, out = int(texts.bounds[row]), []
        for line in np.flatnonzero(failed[first:last]) + first:
            out.append(whole[at:line_starts[line]])
            at = min(int(line_ends[line]) + 1, int(texts.bounds[row + 1]))
        out.append(whole[at:texts.bounds[row + 1]])
        clean[row] = b"".join(out)
    return [*map(pa.array, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, lost, kept)),
            pa.array(clean, pa.binary()).cast(pa.string())]


def clean_lines(docs: DataFrame, keep: list[str] | None = None, rules: Rules = Rules()) -> DataFrame:
    """Every document with its counts, the text left after the line rules, and the verdict.

    ``keep`` names the columns carried along, ``doc_id`` alone if not given. A null or empty
    text has no words and fails. Repeated documents are judged alike, each on its own. An
    empty table gives an empty result. Other columns are not read.
    """
    return map_texts(docs, keep or ["doc_id"], FIELDS, lambda _, texts: judge(texts, rules))


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.

    ``n_chars``, if there is such a column, follows the text.
    """
    state = "quality"
    while state in docs.columns:
        state += "_"
    judged = docs.select(F.struct(*docs.columns).alias(state), "text")
    good = clean_lines(judged, [state], rules).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return good.select(*(new.get(c, F.col(state)[c]).alias(c) for c in docs.columns))
