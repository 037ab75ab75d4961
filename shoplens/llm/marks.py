"""A bitmap of fixed size that tells most keys of a distributed set from all others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27  # bits, whatever the number of keys
_PAGE = 32768  # bits that Spark's bitmap functions keep together


def marks_of(keys: DataFrame, column: str) -> bytes:
    """Mark every value of a column of longs.  A value that is not there may be marked, too; the more there are, the likelier."""
    slot = F.pmod(column, F.lit(MARKS))
    pages = keys.select(F.floor(slot / _PAGE).alias("page"), (slot % _PAGE).alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = bytearray(MARKS // 8)
    for row in pages.toLocalIterator():
        marks[row["page"] * _PAGE // 8:(row["page"] + 1) * _PAGE // 8] = row["bits"]
    return bytes(marks)


def is_marked(marks: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key, a 64-bit number, is marked."""
    slot = keys.view(np.uint64) % np.uint64(MARKS)
    return np.frombuffer(marks, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
