"""Language of every word in text that may switch languages, and of whole texts.

A linear-chain conditional random field labels the words of each line. Affixes,
character n-grams and the word itself (the lexicon) speak for a language;
learned transitions say how likely the language changes from one word to the
next. Forward and backward passes give each word's probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paireval.llm.frames import annotate, share, text_bytes
from paireval.llm.words import NOT_ALPHANUMERIC, character_grams, find_words

BITS = 16
SIZES = (2, 3, 4)
TRAINING_TEXTS = 200  # most texts of each language that the model is fitted on
EPOCHS = 3
STRETCH = 64  # words; longer lines are labelled in stretches of this length
UNDETERMINED = "und"


class Model(NamedTuple):
    """Languages, weight of each feature for each of them, and transition weights."""

    languages: list
    weights: np.ndarray
    transitions: np.ndarray


def marginals(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray, count: bool = False) -> tuple:
    """Label probabilities of every word and, if `count`, the expected number of each transition.

    `scores` has a row per word; chain c holds the rows bounds[c] to bounds[c+1].
    All chains advance together, one word at a time.
    """
    n_labels = scores.shape[1]
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    everywhere = np.ones((n_labels, n_labels), np.float32)  # multiplying by it puts the sum in every column
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1 if len(lengths) else 1), side="right")
    # Rows in the order of their place in the chain: place t is a slice, as long as chains are active.
    slots = np.concatenate([starts[:n] + t for t, n in enumerate(active)]) if len(active) else np.zeros(0, int)
    first = np.cumsum(active) - active
    local = scores[slots].astype(np.float32)
    local = np.exp(local - local.max(axis=1, keepdims=True)) if len(slots) else local
    forward, backward = local.copy(), np.ones_like(local)
    for t, (n, at) in enumerate(zip(active, first)):
        own = forward[at : at + n]
        if t:
            own *= forward[first[t - 1] : first[t - 1] + n] @ step
        own /= own @ everywhere
    for t in range(len(active) - 1, 0, -1):
        at, n, before = first[t], active[t], first[t - 1]
        behind = (backward[at : at + n] * local[at : at + n]) @ step.T
        backward[before : before + n] = behind / (behind @ everywhere)
    both = forward * backward
    chance = np.empty_like(both)
    chance[slots] = both / np.maximum(both @ everywhere, 1e-30)
    if not count:
        return chance, None
    expected = np.zeros((n_labels, n_labels))
    for t in range(1, len(active)):
        at, n, before = first[t], active[t], first[t - 1]
        pairs = forward[before : before + n, :, None] * step * (local[at : at + n] * backward[at : at + n])[:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return chance, expected


def _stretches(bounds: np.ndarray) -> np.ndarray:
    """The same bounds with further ones, so that no chain is longer than STRETCH."""
    parts = -(-np.diff(bounds) // STRETCH)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(bounds[:-1], parts) + within * STRETCH, bounds[-1])


def _word_features(data: np.ndarray, words):
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    features, owners = character_grams(data, words.starts[first], words.ends[first], SIZES, BITS)
    return features, owners, 1 / np.sqrt(np.bincount(owners, minlength=len(first))), inverse


def _scores(weights: np.ndarray, features, owners, scale) -> np.ndarray:
    columns = [np.bincount(owners, weights[features, k], len(scale)) * scale for k in range(weights.shape[1])]
    return np.stack(columns, axis=1)


def fit(lines: list[str], labels: list[int], languages: list, epochs: int = EPOCHS) -> Model:
    """Trains on lines of known language, two of them joined into each chain.

    The joint shows the model where text switches from one language to another.
    """
    rng = np.random.default_rng(1)
    order = rng.permutation(len(lines))
    data, offsets = text_bytes(pa.array([lines[i] for i in order], pa.string()))
    words = find_words(data, offsets, NOT_ALPHANUMERIC)
    features, owners, scale, inverse = _word_features(data, words)
    gold = np.repeat(np.array([labels[i] for i in order], int), np.diff(words.bounds))
    weights = np.zeros((1 << BITS, len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    squares, transition_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    chains = words.bounds[::2] if len(lines) % 2 == 0 else np.append(words.bounds[::2], words.bounds[-1])
    for _ in range(epochs if len(words.hashes) else 0):
        for part in np.array_split(np.arange(len(chains) - 1), max(1, len(chains) // 200)):
            if not len(part) or chains[part[0]] == chains[part[-1] + 1]:
                continue
            a, b = chains[part[0]], chains[part[-1] + 1]
            scores = _scores(weights, features, owners, scale)[inverse[a:b]]
            own = chains[part[0] : part[-1] + 2] - a
            chance, expected = marginals(scores, own, transitions, count=True)
            error = chance - np.eye(len(languages))[gold[a:b]]
            inside = np.ones(b - a, bool)
            inside[own[:-1][own[:-1] < b - a]] = False
            seen = np.zeros_like(transitions)
            later = np.flatnonzero(inside)
            np.add.at(seen, (gold[a:b][later - 1], gold[a:b][later]), 1)
            gradient = np.stack(
                [
                    np.bincount(features, (np.bincount(inverse[a:b], error[:, k], len(scale)) * scale)[owners], 1 << BITS)
                    for k in range(len(languages))
                ],
                axis=1,
            ) / (b - a)
            squares += gradient**2
            weights -= 0.2 * gradient / np.sqrt(squares)
            gradient = (expected - seen) / (b - a)
            transition_squares += gradient**2
            transitions -= 0.2 * gradient / np.sqrt(transition_squares)
    return Model(languages, weights.astype(np.float32), transitions)


def train(documents: DataFrame, usable: Column, texts: int = TRAINING_TEXTS) -> Model:
    """Fits the model on the lines of at most `texts` documents of each language.

    Only rows that are `usable` and have a text and a language count; the choice
    among them is by a hash of doc_id. No such row gives a model without languages.
    """
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id", "lang").withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") <= texts)
    sample = known.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    rows = [(text, lang) for _, text, lang in sorted(map(tuple, sample.select("doc_id", "text", "lang").collect()))]
    languages = sorted({lang for _, lang in rows})
    lines = [(line, languages.index(lang)) for text, lang in rows for line in text.split("\n") if line.strip()]
    return fit([x for x, _ in lines], [k for _, k in lines], languages)


def label(documents: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Adds `lang_pred`, the language most words of the text are in, and `lang_share`, their share.

    Null texts and texts without a letter are 'und' with share 0.
    """
    shared = share(documents.sparkSession, model)

    def run(batch: pa.RecordBatch) -> dict:
        model = shared()
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, NOT_ALPHANUMERIC)
        names, share = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
        if len(words.hashes) and model.languages:
            features, owners, scale, inverse = _word_features(data, words)
            lines = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10)]))
            chains = _stretches(np.unique(np.searchsorted(words.starts, lines)))
            chance, _ = marginals(_scores(model.weights, features, owners, scale)[inverse], chains, model.transitions)
            row = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            total = np.stack([np.bincount(row, chance[:, k], len(batch)) for k in range(chance.shape[1])], axis=1)
            known = np.diff(words.bounds) > 0
            known &= np.array(batch.column("_letters").to_pylist(), bool)
            names[known] = np.array(model.languages, object)[total.argmax(axis=1)][known]
            share[known] = np.minimum(1, total.max(axis=1) / np.maximum(1, np.diff(words.bounds)))[known]
        return {"lang_pred": names.tolist(), "lang_share": share}

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = {"lang_pred": pa.string(), "lang_share": pa.float64()}
    kept = [c for c in (documents.columns if keep is None else keep)]
    return annotate(documents.withColumn("_letters", letters), run, fields, keep=kept)
