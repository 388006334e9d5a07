"""Finding the keys that several members share, with one compact shuffle.

Tasks pack their (key, member) entries into one binary value per bucket, so a
shuffled entry costs its own bytes and no row.  A key that is frequent inside
a task sends one entry to its bucket; the task's other members of that key
are known to share it and travel spread over all buckets.  So the entries of
one key in one bucket are at most as many as there are tasks' slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket int, entries binary"


def buckets(df: DataFrame) -> int:
    """Buckets for a shuffle: a few for each shuffle partition of the session."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(key: np.ndarray, members: list[np.ndarray], count: int) -> Iterator[pa.RecordBatch]:
    """Packed entries of one slice: columns key, state and the member columns.

    State 0: shared if another task's slice has the key; 1: shared, and stands
    for its slice; 2: shared.
    """
    order = np.argsort(key, kind="stable")
    key = key[order]
    again = np.zeros(len(key), bool)
    again[1:] = key[1:] == key[:-1]
    state = again * np.uint64(2)
    state[:-1][again[1:] & ~again[:-1]] = 1
    spread = key + np.where(again, np.arange(len(key), dtype=np.uint64), np.uint64(0))
    bucket = (spread % np.uint64(count)).astype(np.int32)
    table = np.column_stack([key, state, *(m[order].astype(np.uint64, copy=False) for m in members)])
    order = np.argsort(bucket, kind="stable")
    bucket, table = bucket[order], table[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    yield pa.record_batch({
        "bucket": pa.array(bucket[cuts], pa.int32()),
        "entries": pa.array([x.tobytes() for x in np.split(table, cuts[1:])] if len(cuts) else [], pa.binary())})


def shared(packed: DataFrame, members: list[str]) -> DataFrame:
    """(cell, *members), bigint, for every entry whose key another entry has too."""
    width = 2 + len(members)

    def find(group: pa.Table) -> pa.Table:
        table = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64)
                                for chunk in group.column("entries").chunks for x in chunk]).reshape(-1, width)
        table = table[np.argsort(table[:, 0], kind="stable")]
        key, state = table[:, 0], table[:, 1]
        stands = np.flatnonzero(state < 2)
        same = key[stands][1:] == key[stands][:-1]
        keep = state > 0
        keep[stands[1:][same]] = True
        keep[stands[:-1][same]] = True
        found = table[keep].view(np.int64)
        return pa.table({"cell": found[:, 0]} | {m: found[:, 2 + i] for i, m in enumerate(members)})

    schema = "cell bigint, " + ", ".join(f"{m} bigint" for m in members)
    return packed.groupBy("bucket").applyInArrow(find, schema)
