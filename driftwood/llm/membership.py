"""A filter of fixed size for values that may be in a large table.

Each value sets one bit, chosen by its hash. A value without its bit isn't in the
table; one with it may be. Dropping the former before a join leaves the join's
result as it is and keeps most other rows out of the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the filter: 8 MB, however many values there are.
BITS = 2 ** 26
_BITMAP = 32_768


def place(value: str) -> Column:
    """A value's bit. For texts it is ``xxh64(text, seed=42) % BITS``."""
    return F.pmod(F.xxhash64(value), F.lit(BITS))


def members(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column's values as bytes; see ``may_hold``."""
    found = (values.select(place(column).alias("place")).groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits")).collect())
    bits = np.zeros(BITS // 8, np.uint8)
    for part, some in found:  # at most BITS / 32,768 rows of 4 KB
        bits[part * _BITMAP // 8:][:len(some)] = np.frombuffer(some, np.uint8)
    return bits


def may_hold(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
