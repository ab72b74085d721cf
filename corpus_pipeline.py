"""From raw documents to packed training sequences, in five stages.

STAGES lists (name, function) pairs. A function takes the session, the documents left by the
stage before and the folder of the tables, and returns the documents that go on; the last one
returns the pieces of the packed sequences. run() writes each result and reads it back, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pesaflow.llm import exact, mixing, near, packing, quality
from pesaflow.session import new_location


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines, and documents that lose too much text."""
    return quality.keep_good(docs)


def no_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact.drop_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return near.drop_similar(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("exact copies", no_copies),
    ("near duplicates", no_near_copies),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    at = new_location(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{at}/{step}")
        docs = spark.read.parquet(f"{at}/{step}")
    return docs
