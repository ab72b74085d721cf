"""Connected components of a graph given as edges, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesaflow.session import new_location


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with.

    Takes edges (a, b) of two comparable ids. Alternates large-star and small-star steps: each
    node's larger neighbours, then its smaller ones, are linked to the smallest neighbour,
    until every component is a star around its smallest node. Each step aggregates and joins
    on nodes, and writes its edges, so neither lineage nor memory grows with the rounds.
    """
    spark, at = edges.sparkSession, new_location(edges.sparkSession, "components")

    def least(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return edges.join(smallest, "a")

    edges, before, turn = edges.where("a != b").select("a", "b"), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = least(large)
        small = near.select("a", F.col("m").alias("b")).unionByName(near.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small.distinct().write.parquet(f"{at}/{turn}")
        edges = spark.read.parquet(f"{at}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
