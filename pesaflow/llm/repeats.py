"""Exact substring deduplication with a sparse suffix array.

A byte goes if a string of ``length`` bytes that covers it also starts elsewhere. Sorting a
suffix for each byte of a corpus would need hundreds of times its size, so only suffixes at
anchors are sorted: each window of ``length`` bytes picks as anchor the place near its start
where a short hash is smallest. Equal windows pick equal places, so they meet there.

1. Count the leading bytes of all anchored suffixes. Those that occur once end here.
2. A bit table of the shared leads, of fixed size, goes to the workers. Chance hits only add
   work. The workers send the surroundings of matching anchors on. Splitters, sampled from
   the leads, deal them to buckets by leading bytes, so equal windows never part.
3. Each bucket sorts its suffixes, and its texts before the anchors backwards. Windows are
   equal where both sides agree for long enough, which the common-prefix lengths of the two
   orders tell.
4. Leads that occur very often would overfill a bucket. Their windows are counted one by one,
   by hash, in a plain aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pesaflow.llm.bits import bit_table, may_hold
from pesaflow.llm.text import Texts, map_texts, pieces
from pesaflow.session import new_location

LENGTH = 400
BUCKET = 10_000
# Surroundings with equal leads that one task can sort: about 650 bytes each, a few times over.
OFTEN = 50_000
MOST_OFTEN = 1_000_000
SHORT = 32


class Anchors(NamedTuple):
    """Runs of window starts that share an anchor: row, first and last start, anchor, lead hash."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    lead: np.ndarray


def reach(length: int) -> int:
    """How far behind a window's start its anchor may lie."""
    return length * 5 // 8


def anchors(texts: Texts, length: int, sums: np.ndarray) -> Anchors:
    n, far = len(texts.data), reach(length)
    short = min(SHORT, length - far)
    empty = np.zeros(0, np.int64)
    if n < length:
        return Anchors(empty, empty, empty, empty, empty.view(np.uint64))
    place = np.arange(n - short + 1)
    bits = np.uint64(max(n, 2).bit_length())
    least = (texts.hashes(place, place + short, sums) >> bits << bits) | place.astype(np.uint64)
    covered = 1
    while covered < far + 1:  # least[i] is the smallest of ``covered`` places from i on
        step = min(covered, far + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.arange(n - length + 1)
    row = texts.row_of(starts)
    inside = starts + length <= texts.bounds[row + 1]
    starts, row = starts[inside], row[inside]
    at = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1) | (np.diff(row, prepend=-1) != 0)) if len(at) else empty
    last = np.append(new[1:], len(at)) - 1 if len(at) else empty
    at_new = at[new]
    return Anchors(row[new], starts[new], starts[last], at_new, texts.hashes(at_new, at_new + length - far, sums))


def leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first seven bytes of each suffix as a number that sorts like them."""
    value = np.zeros(len(at), np.int64)
    for step in range(7):
        value = value << 8 | data[np.minimum(at + step, len(data) - 1)]
    return value


def prefix_classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of equally long byte strings, and each one's common prefix with the one before."""
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable")
    differ = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.append(-1, common)


def repeated_starts(before: np.ndarray, after: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """For each anchor and distance d, whether the window from d bytes before it occurs twice.

    ``before`` holds the bytes before each anchor backwards, ``after`` those from it on, each
    raised by one and filled up with 0. Only distances from ``low`` to ``high`` are windows.
    """
    n = len(low)
    out = np.zeros((n, before.shape[1] + 1), bool)
    left_order, left_common = prefix_classes(before)
    right_order, right_common = prefix_classes(after)
    left, right = np.empty(n, np.int64), np.empty(n, np.int64)
    for d in range(int(low.min()), int(high.max()) + 1):
        rows = np.flatnonzero((low <= d) & (d <= high))
        left[left_order] = np.cumsum(left_common < d)
        right[right_order] = np.cumsum(right_common < length - d)
        key = left[rows] * (n + 1) + right[rows]
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order][1:] == key[order][:-1])
        out[rows[order[same]], d] = True
        out[rows[order[same + 1]], d] = True
    return out


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end (inclusive) of each run of marks in a matrix."""
    edge = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    return row, start, np.nonzero(edge == -1)[1] - 1


def compare(length: int):
    """Sort the suffixes of a bucket; return the spans of window starts that occur twice."""
    far = reach(length)

    def run(bucket: pd.DataFrame) -> pd.DataFrame:
        first, last = bucket["first"].to_numpy(), bucket["last"].to_numpy()
        at = bucket["at"].to_numpy()
        before, after = np.zeros((len(at), far), np.uint8), np.zeros((len(at), length), np.uint8)
        for i, around in enumerate(bucket["around"]):
            raw = np.frombuffer(around, np.uint8) + np.uint8(1)
            split = at[i] - first[i]
            before[i, :split] = raw[:split][::-1]
            after[i, :len(raw) - split] = raw[split:]
        row, start, end = runs(repeated_starts(before, after, at - last, at - first, length))
        return pd.DataFrame({"doc_id": bucket["doc_id"].to_numpy()[row], "digest": bucket["digest"].to_numpy()[row],
                             "first": at[row] - end, "last": at[row] - start})
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The bytes of each text that are left, and the spans removed.

    Returns doc_id, kept (binary: cuts may part a character), n_bytes, n_removed and removed
    (array of start and end, in bytes). All copies of a repeated string go, the first one too;
    overlapping ones count and matches never cross documents. A null text is empty. Texts
    shorter than ``length`` stay whole. Equal rows are copies of each other. Other columns are
    not read.
    """
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "repeats")
    far = reach(length)
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = Texts(part.column("text"))
                found = anchors(texts, length, texts.sums())
                lead, index, times = np.unique(found.lead, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(lead.view(np.int64)), pa.array(leading(texts.data, found.at[index])), pa.array(times)],
                                                 names=["lead", "bytes", "times"])

    (read.select("text").mapInArrow(leads, "lead long, bytes long, times long").groupBy("lead")
     .agg(F.min("bytes").alias("bytes"), F.sum("times").alias("times")).where("times > 1").write.parquet(f"{at}/shared"))
    shared = spark.read.parquet(f"{at}/shared")
    total = shared.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    often = max(OFTEN, total // MOST_OFTEN)
    hot = np.sort(np.array(shared.where(F.col("times") > often).select("lead").toArrow()["lead"]).astype(np.int64))
    table = bit_table(shared.select("lead"))
    buckets = min(-(-total // BUCKET), 100_000)
    cuts = shared.where(F.col("times") <= often).agg(F.percentile_approx("bytes", [i / buckets for i in range(1, buckets)] or [0.5], 10 * max(buckets, 100)).alias("c")).first()[0]
    known = spark.sparkContext.broadcast((table, hot, np.array(cuts or [], np.int64)))

    def owned(part: pa.RecordBatch, rows: np.ndarray, made: list[pa.Array], fields: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column("doc_id").take(rows), part.column("digest").take(rows), *made],
                                          names=["doc_id", "digest", *fields])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hot, cuts = known.value
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = Texts(part.column("text"))
                found = anchors(texts, length, texts.sums())
                select = np.flatnonzero(may_hold(table, found.lead.view(np.int64)) & ~np.isin(found.lead.view(np.int64), hot))
                bucket = np.searchsorted(cuts, leading(texts.data, found.at[select]), side="right")
                base, whole = texts.bounds[found.row], texts.data.tobytes()
                for k in range(0, len(select), 4096):
                    i = select[k:k + 4096]
                    around = [whole[a:b] for a, b in zip(found.first[i], found.last[i] + length)]
                    yield owned(part, found.row[i], [pa.array(x) for x in (found.first[i] - base[i], found.last[i] - base[i], found.at[i] - base[i], bucket[k:k + 4096])]
                                + [pa.array(around, pa.binary())], ["first", "last", "at", "bucket", "around"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = known.value[1]
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = Texts(part.column("text"))
                sums = texts.sums()
                found = anchors(texts, length, sums)
                i = np.flatnonzero(np.isin(found.lead.view(np.int64), hot))
                many = found.last[i] - found.first[i] + 1
                starts = np.arange(many.sum()) + np.repeat(found.first[i] - np.cumsum(many) + many, many)
                rows = np.repeat(found.row[i], many)
                place = pa.array(starts - texts.bounds[rows])
                yield owned(part, rows, [place, place, pa.array(texts.hashes(starts, starts + length, sums).view(np.int64))], ["first", "last", "window"])

    owner = StructType([docs.schema["doc_id"], StructField("digest", LongType()), StructField("first", LongType()), StructField("last", LongType())])
    around = read.mapInArrow(surroundings, StructType([*owner, StructField("at", LongType()), StructField("bucket", LongType()), StructField("around", BinaryType())]))
    found = around.groupBy("bucket").applyInPandas(compare(length), owner)
    if len(hot):
        single = read.mapInArrow(windows, StructType([*owner, StructField("window", LongType())]))
        twice = single.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
        found = found.unionByName(single.join(twice, "window").drop("window"))
    cut = found.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("starts"))

    def keep(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        whole, kept, removed = texts.data.tobytes(), [], []
        for row, starts in enumerate(part.column("starts").to_pylist()):
            spans: list[list[int]] = []
            for run in starts or []:
                if spans and run["first"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], run["last"] + length)
                else:
                    spans.append([run["first"], run["last"] + length])
            base, end = int(texts.bounds[row]), int(texts.bounds[row + 1])
            edges = [0, *(edge for span in spans for edge in span), end - base]
            kept.append(b"".join(whole[base + a:base + b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        sizes = np.diff(texts.bounds)
        return [pa.array(kept, pa.binary()), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept], np.int64)),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    same = read["doc_id"].eqNullSafe(cut["doc_id"]) & (read["digest"] == cut["digest"])
    fields = StructType.fromDDL("kept binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>").fields
    joined = read.join(cut, same, "left").select(read["doc_id"], "text", "starts")
    return map_texts(joined, ["doc_id", "starts"], fields, keep).drop("starts")
