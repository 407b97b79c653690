"""Sets of 64-bit keys as bit maps of a fixed size.

A key's slot is given by its highest bits.  A map says yes to every key of its set and, where slots
are shared, to some others, so it can spare work but not decide a result.  Its size doesn't depend on the
number of keys: it is safe to gather on the driver and to broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 32768


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys.view(np.uint64) >> np.uint64(64 - bits)


def slot_map(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """The packed bit map (``2 ** bits`` bits, lowest first) of all values of a long column."""
    slot = F.shiftrightunsigned(key, 64 - bits) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(slot).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("map")).collect()
    out = np.zeros((max(1, (1 << bits) // BITS_PER_ROW), BITS_PER_ROW // 8), dtype=np.uint8)
    for r in rows:
        out[r["row"] - 1] = np.frombuffer(r["map"], dtype=np.uint8)
    return out.ravel()


def holds(packed: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (packed[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
