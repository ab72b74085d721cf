"""Reports of the corpus operators over the tables of a folder.

Each takes (spark, folder), runs its operator over the whole table and reduces the real
outputs (texts, ids, spans) to a row per document with counts and digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesaflow.llm import alignment, classifier, exact, language, mixing, near, packing, personal, quality, repeats, vectors
from pesaflow.session import new_location

BASE_KINDS = ("email", "ip", "card", "phone")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each text. A tenth of the documents, by checksum of the id, is held
    out of training."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = language.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix at weights 5, 2, 1 takes of each document, and its source's target."""
    mix = mixing.mix_sources(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = packing.pack_documents(documents(spark, folder))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to and whether it is the row that stays."""
    return (exact.copy_groups(documents(spark, folder))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    found = personal.personal_data(documents(spark, folder))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [F.size(F.array_remove(kinds, other)).cast("long") for other in BASE_KINDS]
    counts = [(F.size("spans") - left).alias(f"n_{kind}") for kind, left in zip(BASE_KINDS, counts)]
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it stays."""
    return quality.clean_lines(documents(spark, folder)).drop("clean_text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates (five-word n-grams, Jaccard 0.8 or more) and links of each document."""
    return near.similar_texts(documents(spark, folder)).select("doc_id", "class_id", "links", "text_id", "copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once."""
    left = repeats.remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links between two tokenizers in each document, and how usual the links are in all of them."""
    linked = alignment.align_tokens(documents(spark, folder))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of each embedding, what it loses, and what all of its label lose."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    books = vectors.fit_codebooks(table)
    if books is None:
        return table.where("false").selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error", "'' as codebooks_sha256")
    digest = hashlib.sha256(",".join(map(str, books.entries.reshape(-1).tolist())).encode()).hexdigest()
    # Both are written, so that no vector is coded twice and Spark knows how large the sums are when it joins them.
    at = new_location(spark, "vectors")
    vectors.encode_vectors(table, books, ["vec_id", "label"]).write.parquet(f"{at}/codes")
    codes = spark.read.parquet(f"{at}/codes")
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{at}/labels")
    labels = spark.read.parquet(f"{at}/labels").withColumnRenamed("label", "same")
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of each text. A fifth of the documents, by checksum of the id, is held out of training."""
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = classifier.score_quality(docs, classifier.fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
