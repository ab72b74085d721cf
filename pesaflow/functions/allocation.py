"""Amounts split by weight into parts that add up to them exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesaflow.functions.columns import MONEY, col


def share_out(rows: DataFrame, by: Sequence[str], amount: str | Column, weight: str | Column, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, each row's part of the amount that the rows of a group (``by``) share by weight.

    Every part is rounded down to cents, and the cents that are left go one each to the rows that
    lost most by it (the largest remainder); ``order`` decides between equals. Weights count to six
    decimals, negative or missing ones as 0. A group without weights has null parts. All of the
    arithmetic is in whole numbers. A group must fit in one task: it holds industries or tax
    heads, not transactions.
    """
    group = Window.partitionBy(*by)
    parts = (rows.withColumn("_cents", F.abs(col(amount).cast(MONEY) * 100).cast("decimal(20,0)"))
             .withColumn("_w", F.greatest(F.lit(0), F.coalesce(F.round(col(weight) * 1_000_000), F.lit(0))).cast("decimal(17,0)"))
             .withColumn("_all", F.nullif(F.sum("_w").over(group), F.lit(0)).cast("decimal(38,0)"))
             .withColumn("_part", F.expr("_cents * _w div _all"))
             .withColumn("_lost", F.expr("_cents * _w % _all"))
             .withColumn("_left", F.col("_cents") - F.sum("_part").over(group))
             .withColumn("_place", F.row_number().over(group.orderBy(F.desc("_lost"), *order))))
    cents = F.col("_part") + (F.col("_place") <= F.col("_left")).cast("int")
    return (parts.withColumn(name, (F.signum(col(amount)).cast("int") * cents.cast("decimal(20,0)") / 100).cast(MONEY))
            .drop("_cents", "_w", "_all", "_part", "_lost", "_left", "_place"))
