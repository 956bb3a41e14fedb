"""Packed arrays as rows.

Where a job exchanges far more numbers than documents, tasks send them as
binary blocks, one per bucket, instead of as one row each. A bucket is a range
of hashes; `gather` brings all blocks of a bucket together in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import share
from paireval.llm.words import mix

SCHEMA = "bucket int, kind int, payload binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("payload", pa.binary())])


def split(keys: np.ndarray, buckets: int, *arrays: np.ndarray) -> Iterator[tuple]:
    """Sorts by key and yields (bucket, keys, other arrays) for each bucket that has any."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    arrays = [a[order] for a in arrays]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(cuts)):
        yield int(i), keys[cuts[i] : cuts[i + 1]], *(a[cuts[i] : cuts[i + 1]] for a in arrays)


def packed(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Rows (bucket, kind, payload) as an Arrow batch."""
    columns = list(zip(*rows)) if rows else [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def gather(
    blocks: DataFrame, buckets: int, merge: Callable[[int, Iterator[tuple[int, memoryview]]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Runs `merge(bucket, blocks)` once for each bucket, blocks in the order of their kind.

    Blocks arrive one after another, so `merge` decides what it holds in memory.
    """

    def run(batches):
        def rows():
            for b in batches:
                for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                    yield row

        stream = rows()
        row = next(stream, None)
        while row:
            current = row[0]

            def own():
                nonlocal row
                while row and row[0] == current:
                    yield row[1], memoryview(row[2].as_buffer())
                    row = next(stream, None)

            mine = own()
            yield from merge(current, mine)
            for _ in mine:
                pass

    return blocks.repartition(buckets, "bucket").sortWithinPartitions("bucket", "kind").mapInArrow(run, schema)


def _places(ids: np.ndarray, size: int) -> np.ndarray:
    return mix(ids.view(np.uint64)) >> np.uint64(64 - size.bit_length() + 1)


def id_filter(ids: DataFrame, size: int = 1 << 26) -> Callable[[np.ndarray], np.ndarray]:
    """A function for tasks that tells which of many ids may be among the `ids` of a table.

    It finds all of them, and others the more often the more ids there are, so a join has to
    follow. What is sent to the tasks is a map of `size` bits, whatever the number of ids.
    Null ids match nothing and are left out; the function takes arrays of 64-bit integers.
    """
    ranges = 16
    column = F.col(ids.columns[0])

    def mark(batches):
        for batch in batches:
            places = np.unique(_places(np.array(batch.column(0)), size)).astype(np.int64)
            parts = np.searchsorted(places, np.arange(ranges + 1) * (size // ranges))
            yield packed([(i, 0, places[parts[i] : parts[i + 1]].tobytes()) for i in range(ranges)])

    def merge(bucket, payloads):
        own = np.zeros(size // ranges, bool)
        for _, places in payloads:
            own[np.frombuffer(places, np.int64) - bucket * (size // ranges)] = True
        yield packed([(bucket, 0, np.packbits(own).tobytes())])

    marked = gather(ids.where(column.isNotNull()).select(column.cast("long")).mapInArrow(mark, SCHEMA), ranges, merge, SCHEMA).collect()
    bits = np.zeros((ranges, size // ranges // 8), np.uint8)
    for bucket, _, payload in marked:
        bits[bucket] = np.frombuffer(payload, np.uint8)
    shared = share(ids.sparkSession, bits.ravel())

    def among(values: np.ndarray) -> np.ndarray:
        place = _places(values, size)
        return (shared()[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1

    return among


def may_be_among(ids: DataFrame) -> Column:
    """A condition on the column of `ids`: true for all values that are there and few others, false for null."""
    among = id_filter(ids)

    def check(values: pd.Series) -> pd.Series:
        return pd.Series(among(values.to_numpy(np.int64)))

    column = F.col(ids.columns[0])
    # One null would turn the integers of its whole batch into floats.
    return column.isNotNull() & F.pandas_udf(check, "boolean")(F.coalesce(column.cast("long"), F.lit(0)))


def without_ids(frame: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `frame` whose value in the column of `ids` isn't there; those with a null value stay.

    Only rows that may be among them are shuffled; the others, texts and all, stay where they are.
    """
    doubtful = may_be_among(ids)
    return frame.where(~doubtful).unionByName(frame.where(doubtful).join(ids, ids.columns[0], "left_anti").select(frame.columns))
