"""Exact deduplication: group by a 128-bit content hash, compare bytes inside the groups,
keep one row of each group of equal texts.

Spark groups by hash and text together, so equal hashes alone never join two texts. Copies
are combined before the shuffle: a text that a third of all rows repeat reaches its group
once from each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """MD5 as a 128-bit binary value."""
    return F.unhex(F.md5(text))


def copy_groups(docs: DataFrame, hash_of=content_hash, largest: bool = True) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the text's hash.

    Of equal texts the row with the largest doc_id stays, or with the smallest if ``largest``
    is false. A null text counts as empty. Rows that repeat a doc_id count as rows of their own; ids that are null
    stay behind any other, and a group of such rows alone has a null keep_id and keeps none.
    """
    read = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", hash_of(F.col("text")))
    groups = (read.groupBy("hash", "text").agg((F.max if largest else F.min)("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = read.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
    return (rows.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, largest: bool = True) -> DataFrame:
    """One document of each group of equal texts, whole, in the columns of ``docs``.

    The row with the largest (or smallest) doc_id stays; of rows that repeat it, the one whose
    other columns sort last (or first). Null ids stay behind any other.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    text = F.coalesce("text", F.lit(""))
    row = F.struct((F.col("doc_id").isNull() != F.lit(largest)).alias("rank"), "doc_id", F.col("text").isNotNull().alias("given"),
                   F.struct(F.lit(0), *others).alias("rest"))
    kept = (docs.select(text.alias("text"), row.alias("row"))
            .groupBy(content_hash(F.col("text")).alias("hash"), "text").agg((F.max if largest else F.min)("row").alias("row")))
    back = {"doc_id": F.col("row.doc_id"), "text": F.when(F.col("row.given"), F.col("text"))}
    return kept.select(*((back[c] if c in back else F.col("row.rest")[c]).alias(c) for c in docs.columns))
