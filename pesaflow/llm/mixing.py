"""Mixing sources to target weights by pivotal dependent rounding.

A source's target fixes how many copies of its text the mix needs, say 1.4. Every document
gets the whole copies; the fraction is rounded so that the source's words stay right: two
documents trade probability, weighted by their words, until one of them is at 0 or 1, and the
other trades on. Groups of documents do this in parallel; each leaves at most one undecided,
and these meet in the next level of a tree until one is left for the source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.llm.text import mix
from pesaflow.session import new_location

GROUP = 2_000


def n_words(text: Column) -> Column:
    """Words of a text, the runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source: its documents, words and target.

    Weights go to the sources in code-point order, null last, and start again when they are
    used up. The targets share all words by weight, but none is above ``most`` times its
    source. Ordered by the level at which each reaches its cap, the level that fills the total
    with the sources before capped is highest where the right ones are.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights) + 1).cast("int")))
    capped = capped.withColumn("cap", F.col("source_size") * float(most)).withColumn("ratio", F.col("cap") / F.col("weight"))
    up_to = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(up_to), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0)))
    levels = capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", "source_docs",
                         F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def trade(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> int:
    """Round shares in place, keeping the sum of size times share; the index left undecided, or -1."""
    open_ = -1
    for i in range(len(sizes)):
        if not 0 < shares[i] < 1:
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b = open_, i
        up = min((1 - shares[a]) * sizes[a], shares[b] * sizes[b])
        down = min(shares[a] * sizes[a], (1 - shares[b]) * sizes[b])
        moved = up if draws[i] * (up + down) < down else -down
        shares[a] += moved / sizes[a]
        shares[b] -= moved / sizes[b]
        for k in (a, b):
            if min(shares[k], 1 - shares[k]) < 1e-9:
                shares[k] = round(shares[k])
        open_ = next((k for k in (a, b) if 0 < shares[k] < 1), -1)
    return open_


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (of its source) and copies. A
    source's words in the mix differ from its target by less than one document. No document is
    taken more than ``most`` times. Draws follow from ``seed`` and doc_id, so reruns agree.
    A null text has no words and only whole copies. Rows that repeat a doc_id are rounded each
    on its own. Other columns are not read.
    """
    spark = docs.sparkSession
    at = new_location(spark, "mixing")
    docs.select("doc_id", "source", n_words(F.col("text")).alias("size")).write.parquet(f"{at}/sizes")
    sizes = spark.read.parquet(f"{at}/sizes")
    sources = source_targets(sizes, weights, most)
    largest = sources.agg(F.max("source_docs")).first()[0] or 0

    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(most))), F.lit(0.0))
    rows = (sizes.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
            .withColumn("whole", F.floor(rate)).withColumn("share", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
            .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("group", F.pmod("place", F.greatest(F.ceil(F.col("source_docs") / GROUP), F.lit(1)))))
    schema = rows.withColumn("open", F.lit(False)).schema

    def round_group(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["place", "doc_id", "size"], ignore_index=True)
            draws = (mix(group["place"].to_numpy().view(np.uint64) + np.uint64(len(group))) >> np.uint64(11)) / float(1 << 53)
            shares = group["share"].to_numpy(float, copy=True)
            left = trade(group["size"].to_numpy(float), shares, draws)
            if last and left >= 0:
                shares[left] = float(draws[left] < shares[left])
            return group.assign(share=shares, open=(np.arange(len(group)) == left) & (not last))
        return run

    done, groups, level = None, largest, 0
    while True:
        groups = -(-groups // GROUP)
        rows.groupBy("source", "group").applyInPandas(round_group(groups <= 1), schema).write.parquet(f"{at}/level{level}")
        made = spark.read.parquet(f"{at}/level{level}")
        decided = made.where(~F.col("open"))
        done = decided if done is None else done.union(decided)
        if groups <= 1:
            break
        rows = made.where("open").drop("open").withColumn("group", F.floor(F.col("group") / GROUP))
        level += 1
    return done.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("share").cast("long")).alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as it is taken, in the columns of ``docs``.

    Rows with the same doc_id and source are taken equally often.
    """
    copies = (mix_sources(docs, weights, most, seed).groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.col("doc_id").alias("id_"), F.col("source").alias("from_"), F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias("each_")))
    same = docs["doc_id"].eqNullSafe(copies["id_"]) & docs["source"].eqNullSafe(copies["from_"])
    return docs.join(copies, same).select(*(docs[c] for c in docs.columns), F.explode("each_").alias("turn_")).drop("turn_")
