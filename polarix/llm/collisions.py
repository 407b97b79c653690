"""Members of buckets that hold more than one distinct member."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from polarix.llm.tables import shuffle_width


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows come sorted.  The last distinct row waits for its successor, so a bucket of any size passes as a stream.
    bucket, member, linked = np.empty(0, np.int64), np.empty(0, np.int64), False
    for batch in batches:
        bucket, member = (np.append(x, batch.column(i).to_numpy()) for i, x in enumerate((bucket, member)))
        new = np.ones(len(bucket), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (member[1:] != member[:-1])
        bucket, member = bucket[new], member[new]
        same = np.zeros(len(bucket) + 1, dtype=bool)
        same[0], same[1:-1] = linked, bucket[1:] == bucket[:-1]
        found = (same[:-1] | same[1:])[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[:-1][found]), pa.array(member[:-1][found])], names=["bucket", "member"])
        linked = bool(same[len(bucket) - 1]) if len(bucket) else False
        bucket, member = bucket[-1:], member[-1:]
    if linked:
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(member)], names=["bucket", "member"])


def shared_buckets(rows: DataFrame) -> DataFrame:
    """The distinct rows (bucket, member) whose bucket has another member."""
    dealt = rows.select("bucket", "member").repartition(shuffle_width(rows.sparkSession), "bucket")
    return dealt.sortWithinPartitions("bucket", "member").mapInArrow(_shared, "bucket long, member long")
