"""N-gram Jaccard join: texts whose sets of word n-grams are alike.

Equal texts are joined first. MinHash bands, chosen for the recall wanted, bring similar texts
into common buckets, and texts that buckets connect form a candidate group. Every text is then
sent to its group once, where full n-gram sets decide about each pair. Large groups are cut
into blocks that meet in pairs, so no task holds a whole one. Pairs never become rows: tasks
return each text's number of links and what it is connected with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from pesaflow.llm.bits import bit_table, may_hold
from pesaflow.llm.graph import components
from pesaflow.llm.text import Texts, combine, map_texts, mix
from pesaflow.session import new_location

BLOCK = 500
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, most: int = 192) -> tuple[int, int]:
    """Bands and rows per band: the most selective that find a pair at ``similarity`` with
    probability ``recall`` and use at most so many hashes."""
    fits = []
    for rows in range(1, 33):
        chance = similarity ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= most:
            fits.append((bands, rows))
    return fits[-1]


def ngrams(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all word n-grams; a text with fewer words counts as one n-gram."""
    words, rows = texts.word_hashes(), texts.word_rows
    count = texts.per_row(rows)
    width = np.minimum(n, count)[rows]
    first = np.searchsorted(rows, rows)
    last = first + count[rows]
    whole = np.flatnonzero(np.arange(len(rows)) + width <= last)
    grams = np.zeros(len(whole), np.uint64)
    for step in range(n):
        inside = width[whole] > step
        grams[inside] = combine(grams[inside], words[whole[inside] + step])
    return rows[whole], grams


def band_hashes(texts: Texts, n: int, bands: int, rows: int) -> list[np.ndarray | None]:
    """One hash for each band of each text; None for a text without words."""
    owner, grams = ngrams(texts, n)
    out: list[np.ndarray | None] = [None] * texts.rows
    if not len(owner):
        return out
    present, starts = np.unique(owner, return_index=True)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((bands, len(present)), np.uint64)
    for band in range(bands):
        least = [np.minimum.reduceat(grams * factor, starts) for factor in factors[band * rows:(band + 1) * rows]]
        keys[band] = combine(np.full(len(present), band, np.uint64), *least)
    for i, row in enumerate(present):
        out[row] = keys[:, i].view(np.int64)
    return out


def link(owners: np.ndarray, grams: np.ndarray, texts: int, similarity: float) -> np.ndarray:
    """Which pairs of texts reach the Jaccard similarity, as a square matrix."""
    sizes = np.bincount(owners, minlength=texts).astype(np.float32)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # others add nothing to an intersection
    _, column = np.unique(column[shared], return_inverse=True)
    owners = owners[shared]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    common = np.zeros((texts, texts), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((texts, min(COLUMNS, int(column[b - 1]) - start + 1)), np.float32)
        part[owners[a:b], column[a:b] - start] = 1
        common += part @ part.T
    # The small allowance is for thresholds that binary fractions can't hold.
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    linked &= common > 0
    np.fill_diagonal(linked, False)
    return linked


def compare(n: int, similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compare the texts of one tile: all of one block, or those of one block with another's."""
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        rows, grams = ngrams(Texts(pa.array(tile["text"], pa.large_string())), n)
        distinct = pd.DataFrame({"row": rows, "gram": grams}).drop_duplicates()
        linked = link(distinct["row"].to_numpy(), distinct["gram"].to_numpy(), len(tile), similarity)
        block = tile["block"].to_numpy()
        if tile["left"].iat[0] != tile["right"].iat[0]:
            linked &= block[:, None] != block
        ids = tile["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        label, linked = np.arange(len(ids)), linked[np.ix_(order, order)]
        reach = linked | np.eye(len(ids), dtype=bool)
        while True:
            least = np.where(reach, label, len(ids)).min(axis=1)
            if (least == label).all():
                break
            label = least
        return pd.DataFrame({"a": ids[order], "b": ids[order][label], "links": linked.sum(axis=1)})
    return run


def similar_texts(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """The class of near duplicates of each document.

    Returns doc_id; text_id, the smallest doc_id with the same text; copies, the documents with
    that text; links, the number of different texts with at least this Jaccard similarity; and
    class_id, the smallest doc_id connected through links. A null text counts as empty. Texts
    without words have no links. Rows without a doc_id get no class unless a copy has one.
    Different texts under one doc_id count as one. Other columns are not read.
    """
    spark, at = docs.sparkSession, new_location(docs.sparkSession, "near")
    bands, rows = choose_bands(similarity, recall)
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    map_texts(read, ["doc_id", "digest"], [StructField("bands", ArrayType(LongType()))],
              lambda _, texts: [pa.array(band_hashes(texts, n, bands, rows), pa.list_(pa.int64()))]).write.parquet(f"{at}/signatures")
    signatures = spark.read.parquet(f"{at}/signatures")
    texts = signatures.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"))

    own = signatures.join(texts, "digest").where("doc_id = text_id")
    entries = own.select(F.col("doc_id").alias("a"), F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    candidates = components(entries.join(hubs, "bucket").where("a != b").select("a", "b").distinct())

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (candidates.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumnsRenamed({"node": "id"}))
    known = spark.sparkContext.broadcast(bit_table(candidates.select(F.xxhash64("node"))))

    def candidate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(known.value, batch.column("key").to_numpy()))).select(["doc_id", "text"])

    # Texts without a candidate partner leave before the shuffle.
    texts_left = read.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(candidate_texts, read.select("doc_id", "text").schema)
    members = (texts_left.join(placed, texts_left["doc_id"] == placed["id"]).select("id", "text", "component", "block", "blocks").distinct()
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))
    (members.drop("other", "blocks").groupBy("component", "left", "right")
     .applyInPandas(compare(n, similarity), "a long, b long, links long").write.parquet(f"{at}/links"))
    links = spark.read.parquet(f"{at}/links")

    classes = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    known = (texts.join(counts, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
             .select("digest", "text_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "text_id").alias("class_id")))
    return signatures.select("doc_id", "digest").join(known, "digest").drop("digest")


def drop_similar(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near duplicates, in the columns of ``docs``.

    Documents without a doc_id stay.
    """
    others = similar_texts(docs, n, similarity).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
