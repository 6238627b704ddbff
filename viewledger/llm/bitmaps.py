"""A set of 64-bit keys as a bitmap of fixed size, to skip rows before a join.

The bitmap has one bit per hash value modulo its size.  A key of the set always
passes; others pass by chance, and the join behind the bitmap removes them.
Its size never depends on the data, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap: 2 MB, collected as at most 262,144 words.
BITS = 1 << 24


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of longs, combined by Spark word by word."""
    bit = F.pmod(F.col(column), F.lit(BITS))
    words = (keys.where(F.col(column).isNotNull())
             .select((bit / 64).cast("int").alias("word"),
                     F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (uint64, or a long's bits) may be in the set."""
    bits = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bitmap[(bits >> np.uint64(6)).astype(np.int64)]
            >> (bits & np.uint64(63))) & np.uint64(1) != 0
