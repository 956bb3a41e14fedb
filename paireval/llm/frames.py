"""Running numpy code over the Arrow batches of a DataFrame, and intermediate tables."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from paireval.session import apply_job_settings, shared_dir

# Texts differ in length by orders of magnitude, so a batch holds few of them.
TEXTS_PER_BATCH = 500


def prepare(spark: SparkSession) -> None:
    """Applies the plan settings of the jobs and small Arrow batches to a session."""
    apply_job_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written as a table of its own in the shared folder and read back.

    Cuts the lineage, so that later steps repeat no work and a lost executor
    costs only its running tasks.
    """
    path = shared_dir(frame.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def share(spark: SparkSession, value) -> Callable:
    """Sends a value to all tasks once; the result returns it when called.

    Unlike a plain broadcast variable this also carries objects of classes that executors can't import.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    unpacked: list = []

    def get():
        if not unpacked:
            unpacked.append(pickle.loads(packed.value))
        return unpacked[0]

    return get


def annotate(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    fields: dict[str, pa.DataType],
    keep: list[str] | None = None,
    at_once: int = 0,
) -> DataFrame:
    """Adds columns that `compute` derives from each Arrow batch, row for row.

    `keep` names the input columns that stay (all by default). An input column
    with the name of a new one is replaced. `compute` gets several batches as one
    until they have `at_once` bytes.
    """
    kept = [c for c in (frame.columns if keep is None else keep) if c not in fields]
    schema = StructType(
        [frame.schema[c] for c in kept] + [StructField(name, from_arrow_type(kind)) for name, kind in fields.items()]
    )

    def joined(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= at_once:
                yield held
                held, size = [], 0
        if held:
            yield held

    def run(batches):
        for held in joined(batches):
            batch = held[0] if len(held) == 1 else pa.concat_batches(held)
            new = compute(batch)
            columns = [batch.column(c) for c in kept]
            columns += [v if isinstance(v := new[name], pa.Array) else pa.array(v, kind) for name, kind in fields.items()]
            whole, start = pa.RecordBatch.from_arrays(columns, names=[*kept, *fields]), 0
            for part in held:
                yield whole.slice(start, len(part))
                start += len(part)

    return frame.mapInArrow(run, schema)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between every two neighbouring bounds (0 where they are equal)."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[bounds[1:]] - running[bounds[:-1]]
