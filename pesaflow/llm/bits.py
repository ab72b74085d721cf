"""A bit table of fixed size that tells which 64-bit keys can't be in a set.

It is small enough to broadcast however large the set is. A full table only lets more keys
pass, so it may spare work but never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 28


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table of the keys in the only column, a long; their bits are set on the executors."""
    slot = F.col(keys.columns[0]).bitwiseAND((1 << BITS) - 1)
    words = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[np.array(words["word"])] = np.array(words["bits"]).astype(np.int64).view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.int64).view(np.uint64) & np.uint64((1 << BITS) - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
