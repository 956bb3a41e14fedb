"""A pair classifier trained by gradient steps, for every dataset at once.

The model is multinomial logistic regression over hashed pair features. Rows of a
dataset are dealt into chunks by a hash of their id, so a large dataset is spread over many tasks.
In each round every chunk starts from the dataset's current weights and passes once over its
rows in small batches; the new weights are the means over the chunks, each feature weighted by how many rows
of the chunk have it. Chunks, row order and steps depend on the data alone, not on how it is partitioned.

Weights are rows (dataset_id, feature, w), w holding one number per class.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.functions.logits import argmax
from paireval.operators.classifier import pair_features

FEATURES = 1 << 16  # hashed features per dataset; one more is present in every row
CHUNK_ROWS = 50_000
BATCH_ROWS = 64
STEP = 0.1
SHRINKAGE = 0.01  # pulls weights towards zero
_K = len(LABEL_NAMES)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def examples(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(dataset_id, chunk, pair_id, label, features) of canonical pairs, features as distinct numbers."""
    hashed = F.transform("features", lambda f: F.pmod(F.xxhash64(f), F.lit(FEATURES)).cast("int"))
    numbered = pair_features(rows).select(
        "dataset_id", "pair_id", "label", F.concat(F.array_distinct(hashed), F.array(F.lit(FEATURES))).alias("features")
    )
    chunks = rows.groupBy("dataset_id").agg((F.floor(F.count("*") / chunk_rows) + 1).alias("chunks"))
    chunk = F.pmod(F.xxhash64("pair_id"), F.col("chunks"))
    return numbered.join(chunks, "dataset_id").select("dataset_id", chunk.alias("chunk"), "pair_id", "label", "features")


def _with_weights(rows: DataFrame, weights: DataFrame, compute, schema: str) -> DataFrame:
    """Applies `compute` to the rows of each chunk and the weights of its dataset."""
    chunks = rows.select(F.col("dataset_id").alias("owner"), F.col("chunk").alias("part")).distinct()
    sent = weights.withColumnRenamed("dataset_id", "owner").join(chunks, "owner")
    return rows.groupBy("dataset_id", "chunk").cogroup(sent.groupBy("owner", "part")).applyInArrow(compute, schema)


def _arrays(rows: pa.Table, weights: pa.Table):
    """The rows in order of id, as flat features with the bounds of each row, and weights of the features that occur."""
    rows = rows.sort_by("pair_id")
    lists = rows.column("features").combine_chunks()
    present, features = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    w = np.zeros((FEATURES + 1, _K))
    if len(weights):
        w[weights.column("feature").to_numpy()] = weights.column("w").combine_chunks().flatten().to_numpy().reshape(-1, _K)
    return rows, features, bounds, present, w[present]


def train_round(train: DataFrame, weights: DataFrame, step: float = STEP) -> DataFrame:
    """Weights after one more pass over all rows of `examples`; empty `weights` start from zero."""

    def learn(rows: pa.Table, before: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({"dataset_id": pa.array([], pa.int64()), "feature": pa.array([], pa.int32()), "n": pa.array([], pa.int64()), "w": pa.array([], pa.list_(pa.float64()))})
        rows, features, bounds, present, w = _arrays(rows, before)
        gold = np.eye(_K)[rows.column("label").to_numpy()]
        squares = np.full(w.shape, 1e-2)
        # Neighbouring ids often share a premise, so that batches take rows from all over the chunk.
        order = np.random.default_rng(0).permutation(len(gold))
        for at in range(0, len(order), BATCH_ROWS):
            batch = order[at : at + BATCH_ROWS]
            sizes = bounds[batch + 1] - bounds[batch]
            row = np.repeat(np.arange(len(batch)), sizes)
            own = features[np.repeat(bounds[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))]
            scores = np.stack([np.bincount(row, w[own, c], len(batch)) for c in range(_K)], axis=1)
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - gold[batch])[row]
            touched, place = np.unique(own, return_inverse=True)
            slope = np.stack([np.bincount(place, error[:, c], len(touched)) for c in range(_K)], axis=1)
            slope += SHRINKAGE * len(batch) * w[touched]
            squares[touched] += slope**2
            w[touched] -= step * slope / np.sqrt(squares[touched])
        n = np.bincount(features, minlength=len(present))
        return pa.table(
            {
                "dataset_id": pa.array([rows.column("dataset_id")[0].as_py()] * len(present), pa.int64()),
                "feature": pa.array(present, pa.int32()),
                "n": pa.array(n, pa.int64()),
                "w": pa.ListArray.from_arrays(np.arange(0, w.size + 1, _K, dtype=np.int32), w.ravel()),
            }
        )

    new = _with_weights(train, weights, learn, "dataset_id long, feature int, n long, w array<double>")
    mean = [F.sum(F.col("n") * F.get("w", F.lit(c))) / F.sum("n") for c in range(_K)]
    return new.groupBy("dataset_id", "feature").agg(F.array(*mean).alias("w"))


def score(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """(dataset_id, pair_id, gold, logits, pred) of rows of `examples`; features without a weight count nothing."""

    def run(rows: pa.Table, weights: pa.Table) -> pa.Table:
        rows, features, bounds, _, w = _arrays(rows, weights)
        row = np.repeat(np.arange(len(rows)), np.diff(bounds))
        scores = np.stack([np.bincount(row, w[features, c], len(rows)) for c in range(_K)], axis=1)
        lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, _K, dtype=np.int32), scores.ravel())
        return pa.table({"dataset_id": rows.column("dataset_id"), "pair_id": rows.column("pair_id"), "gold": rows.column("label"), "logits": lists})

    scored = _with_weights(rows, weights, run, "dataset_id long, pair_id long, gold int, logits array<double>")
    return scored.withColumn("pred", argmax(F.col("logits")))
