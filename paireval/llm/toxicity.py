"""Subword classifier of harmful texts.

A text is the bag of its words and their character n-grams. Their embeddings are
averaged and a linear softmax turns the average into a probability; both are
trained together. A misspelt or inflected word that was never seen still shares
most of its n-grams with the known one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import annotate, share, text_bytes
from paireval.llm.words import NOT_ALPHANUMERIC, character_grams, find_words

BITS = 17
SIZES = (3, 4, 5)
DIMENSIONS = 8
TRAINING_ROWS = {1: 2000, 0: 3000}  # most texts of each label that the model is fitted on
STEPS = 350
TEXTS_PER_STEP = 256
PADDING = 400  # features without meaning that every average holds, so that a few words alone prove little


class Model(NamedTuple):
    """What the trained embeddings and softmax amount to: a log-odds share per feature."""

    weights: np.ndarray
    bias: float


def _bags(column: pa.Array):
    """Features of the distinct words of a batch, and which text has which word with what weight.

    A word that a text repeats n times weighs the fourth root of n, so that a text made of a
    few repeated words isn't judged by one of them.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, NOT_ALPHANUMERIC)
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    features, owners = character_grams(data, words.starts[first], words.ends[first], SIZES, BITS)
    row = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    pairs, times = np.unique(row * len(first) + inverse, return_counts=True)
    return pairs // max(1, len(first)), pairs % max(1, len(first)), times**0.25, features, owners, len(first)


def _training_bags(batch: pa.RecordBatch) -> dict:
    """Each text's features and their shares of its average, as packed arrays."""
    features, shares = [], []
    for text in batch.column("text"):
        _, _, weight, own, owners, _ = _bags(pa.array([text.as_py()], pa.string()))
        bag = np.bincount(own, weight[owners] if len(own) else None, minlength=1 << BITS)
        features.append(np.flatnonzero(bag).astype(np.int32).tobytes())
        shares.append((bag[bag > 0] / (bag.sum() + PADDING)).astype(np.float32).tobytes())
    return {"features": features, "shares": shares}


def fit(features: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> Model:
    """Trains embeddings and softmax jointly, by Adam steps on small batches of texts."""
    rng = np.random.default_rng(1)
    size = 1 << BITS
    embeddings = rng.normal(0, 0.01, (size, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 10, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    parameters = [embeddings, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros(1)) for p in parameters]
    rates = (1.2, 0.02, 0.05)
    usable = np.array([i for i, f in enumerate(features) if len(f)], int)
    if len(set(labels[usable].tolist())) < 2:
        return Model(np.zeros(size, np.float32), -5.0)  # nothing is known to be harmful
    waiting = np.zeros(0, int)
    for step in range(steps):
        if len(waiting) < TEXTS_PER_STEP:
            waiting = np.append(waiting, rng.permutation(usable))
        rows, waiting = waiting[:TEXTS_PER_STEP], waiting[TEXTS_PER_STEP:]
        index = np.concatenate([features[r] for r in rows])
        lengths = np.array([len(features[r]) for r in rows])
        share = np.concatenate([shares[r] for r in rows])
        starts = np.cumsum(lengths) - lengths
        average = np.add.reduceat(embeddings[index] * share[:, None], starts)
        logits = average @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.eye(2, dtype=np.float32)[labels[rows]]) / len(rows)
        spread = np.stack([np.bincount(index, share * np.repeat(error[:, k], lengths), size) for k in (0, 1)], axis=1)
        gradients = [spread.astype(np.float32) @ softmax.T, average.T @ error, error.sum(axis=0)]
        for p, g, (m, v), rate in zip(parameters, gradients, moments, rates):
            m += 0.1 * (g - m)
            v += 0.01 * (np.square(g).max() - v)  # one scale for all, so that rare features move little
            p -= rate * (1 - step / steps) * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-8)
    direction = softmax[:, 1] - softmax[:, 0]
    return Model((embeddings @ direction).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, usable: Column, rows: dict[int, int] = TRAINING_ROWS) -> Model:
    """Fits the model on at most `rows[label]` texts of each label, chosen by a hash of doc_id.

    `usable` says of a row of `labels` whether its label may be learnt from. A document that is
    labelled more than once counts as harmful if any label says so. Without
    texts of both labels the model gives every text the same low score. One task gathers the chosen
    texts' features and trains, so that the driver only receives the weights.
    """
    chosen = None
    known = labels.where(usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    for label, most in rows.items():
        own = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = own if chosen is None else chosen.unionByName(own)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    bags = annotate(sample, _training_bags, {"features": pa.binary(), "shares": pa.binary()}, keep=["toxic"])

    def learn(batches):
        found = pa.Table.from_batches(batches, bag_schema).sort_by([("toxic", "ascending"), ("features", "ascending")])
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in found.column(name)]
        model = fit(read("features", np.int32), read("shares", np.float32), found.column("toxic").to_numpy().astype(int))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    bag_schema = pa.schema([("toxic", pa.int32()), ("features", pa.binary()), ("shares", pa.binary())])
    model = bags.withColumn("toxic", F.col("toxic").cast("int")).repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return Model(np.frombuffer(model.weights, np.float32), model.bias)


def score(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Adds `toxicity`, the probability that a text is harmful; texts without words get the model's prior."""
    shared = share(documents.sparkSession, model)

    def run(batch: pa.RecordBatch) -> dict:
        model = shared()
        rows, words, weight, features, owners, n = _bags(batch.column("text"))
        total = np.bincount(rows, weight * np.bincount(owners, model.weights[features], n)[words], len(batch))
        count = np.bincount(rows, weight * np.bincount(owners, minlength=n)[words], len(batch))
        logit = model.bias + total / (count + PADDING)
        return {"toxicity": 1 / (1 + np.exp(-np.clip(logit, -50, 50)))}

    return annotate(documents, run, {"toxicity": pa.float64()}, keep=keep)
