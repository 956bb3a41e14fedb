"""Class-based language model over a whole corpus.

A word's probability is that of its class after the previous word's class, times
that of the word within its class. Exchange clustering finds the classes in two steps:

1. The most frequent words, and endings that stand for all others, move between
   classes one by one, as long as the classes of neighbours predict each other better.
2. Every word that occurs at least `CLUSTERED` times then moves to the class that fits
   its own neighbours best. A round gathers the neighbours' classes of each word in a
   shuffle by word and moves all words at once. Rarer words keep the class of their ending.

Counts and classes of all words stay distributed. Only the most frequent ones are
sent to every task; occurrences of all others meet their counts in a shuffle by word.
As the word before another one, a word outside that list counts by its ending.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paireval.llm import blocks
from paireval.llm.frames import annotate, share, stored, sums, text_bytes
from paireval.llm.words import SPACES, endings, find_words

CLASSES = 64
FREQUENT = 511  # words that are a type of their own in the first step
ENDINGS = 512
TYPES = 1 + FREQUENT + ENDINGS  # type 0 is the end of a text
CLUSTERED = 5  # occurrences from which a word's own neighbours choose its class
ROUNDS = 2
SHARED_WORDS = 1 << 18  # words whose counts and classes every task gets
BUCKET_TEXT = 32 << 20
SMOOTHING = 0.5
RANGES = 16  # tasks that add up arrays of counts
_TOKENS_AT_ONCE = 1_500_000
_WORDS_AT_ONCE = 1 << 15


class Vocabulary(NamedTuple):
    """Sorted hashes of the most frequent words, their counts and types."""

    hashes: np.ndarray
    counts: np.ndarray
    types: np.ndarray


class Classes(NamedTuple):
    """Classes of the shared words (`before`: as the previous word) and of endings, and what follows what.

    `between` counts how often each class (column) follows each one (row).
    """

    before: np.ndarray
    own: np.ndarray
    of_ending: np.ndarray
    between: np.ndarray


class Model(NamedTuple):
    """Corpus totals, the shared words, and log10 chances of classes and of a word within its class.

    `clustered` is the share of all words in the corpus whose own neighbours chose their class.
    """

    tokens: int
    distinct: int
    texts: int
    buckets: int
    vocabulary: Vocabulary
    classes: Classes
    follows: np.ndarray
    within: np.ndarray
    clustered: float


def _read(column: pa.Array):
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, SPACES)
    return words, endings(data, words, 3, ENDINGS)


def _counted(keys: np.ndarray, counts: np.ndarray, ending: np.ndarray):
    """Sums the counts of equal keys."""
    order = np.argsort(keys, kind="stable")
    keys, counts, ending = keys[order], counts[order], ending[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1))) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts, ending[starts]


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """The most frequent words of every bucket of word hashes: word, n, ending."""

    def count(batches):
        held, size = [], 0

        def flush():
            keys, counts, ending = _counted(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            parts = blocks.split(keys, buckets, counts, ending)
            return blocks.packed([(i, 0, k.tobytes() + c.tobytes() + e.astype(np.int64).tobytes()) for i, k, c, e in parts])

        for batch in batches:
            words, ending = _read(batch.column(0))
            held.append(_counted(words.hashes, np.ones(len(ending), np.int64), ending))
            size += len(held[-1][0])
            if size > _TOKENS_AT_ONCE:
                yield flush()
                size = 0
        if held:
            yield flush()

    def merge(_, payloads):
        parts = [np.frombuffer(p, np.int64).reshape(3, -1) for _, p in payloads]
        keys, counts, ending = (np.concatenate([p[i] for p in parts]) for i in range(3))
        keys, counts, ending = _counted(keys.view(np.uint64), counts, ending)
        top = np.argsort(-counts, kind="stable")[:SHARED_WORDS]
        columns = [keys[top].view(np.int64), counts[top], ending[top]]
        for i in range(0, len(top), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 10_000]) for c in columns], names=["word", "n", "ending"])

    return blocks.gather(texts.mapInArrow(count, blocks.SCHEMA), buckets, merge, "word long, n long, ending long")


def _vocabulary(counts: DataFrame, most: int) -> Vocabulary:
    """The `most` most frequent words with their types."""
    top = counts.orderBy(F.desc("n"), "word").limit(most).toArrow()
    word, n, ending = (top.column(i).to_numpy() for i in range(3))
    types = np.where(np.arange(len(word)) < FREQUENT, 1 + np.arange(len(word)), 1 + FREQUENT + ending)
    order = np.argsort(word.view(np.uint64))
    return Vocabulary(word.view(np.uint64)[order], n[order], types[order])


def _find(vocabulary: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the vocabulary, and whether it does."""
    if not len(vocabulary.hashes):
        return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
    return at, vocabulary.hashes[at] == hashes


def _pick(values: np.ndarray, at: np.ndarray, known: np.ndarray, other: np.ndarray) -> np.ndarray:
    """`values` at the places that were found, `other` elsewhere."""
    return np.where(known, values[at], other) if len(values) else other


def _sequence(words, types: np.ndarray) -> np.ndarray:
    """Types of all tokens with the end (0) before the first text and behind each."""
    return np.insert(np.insert(types, words.bounds[1:], 0), 0, 0)


def _nonzero(total: np.ndarray) -> pa.RecordBatch:
    """The places and values of all numbers but zeros, as one block for each of RANGES ranges."""
    rows = []
    for i, part in enumerate(np.array_split(total, RANGES)):
        cells = np.flatnonzero(part)
        if len(cells):
            rows.append((i, 0, np.concatenate([cells, part[cells]]).astype(np.int64).tobytes()))
    return blocks.packed(rows)


def _add_up(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of all arrays of `size` numbers that `_nonzero` made blocks of."""

    def add(bucket, payloads):
        total = np.zeros(-(-size // RANGES), np.int64)
        for _, payload in payloads:
            cells, counts = np.frombuffer(payload, np.int64).reshape(2, -1)
            total[cells] += counts
        yield blocks.packed([(bucket, 0, total.tobytes())])

    out = np.zeros(size, np.int64)
    ranges = np.array_split(out, RANGES)
    for bucket, _, payload in blocks.gather(parts, RANGES, add, blocks.SCHEMA).collect():
        ranges[bucket][:] = np.frombuffer(payload, np.int64)[: len(ranges[bucket])]
    return out


def count_neighbours(texts: DataFrame, frequent: Vocabulary) -> np.ndarray:
    """How often each type follows each other one in the corpus."""
    shared = share(texts.sparkSession, frequent)

    def count(batches):
        total = np.zeros(TYPES * TYPES, np.int64)
        for batch in batches:
            words, ending = _read(batch.column(0))
            at, known = _find(shared(), words.hashes)
            own = shared().types[at] if len(shared().types) else at
            types = _sequence(words, np.where(known, own, 1 + FREQUENT + ending))
            total += np.bincount(types[:-1] * TYPES + types[1:], minlength=TYPES * TYPES)
        yield _nonzero(total)

    return _add_up(texts.mapInArrow(count, blocks.SCHEMA), TYPES * TYPES).reshape(TYPES, TYPES)


def exchange(neighbours: np.ndarray, classes: int = CLASSES, rounds: int = 8) -> np.ndarray:
    """Class of each type, by moving types to the class where neighbours predict each other best.

    Type 0, the end of a text, stays alone in class 0. Starts from classes dealt out by
    frequency and stops after `rounds` or when no type moves.
    """
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    n = len(neighbours)
    counts = neighbours.astype(float)
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    order = order[order != 0]
    own = np.zeros(n, int)
    own[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[own]
    right, left = counts @ member, counts.T @ member  # of a type: which classes follow it, and precede it
    between = member.T @ right
    for _ in range(rounds):
        moved = 0
        for t in order:
            old, itself = own[t], counts[t, t]
            after, before = right[t].copy(), left[t].copy()
            after[old] -= itself
            before[old] -= itself
            if not after.sum() + before.sum() + itself:
                continue
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            rows, columns = between + after, between.T + before
            gain = (xlogx(rows) - xlogx(between)).sum(axis=1) + (xlogx(columns) - xlogx(between.T)).sum(axis=1)
            middle = between.diagonal()
            gain += xlogx(middle + after + before + itself) - xlogx(middle + after) - xlogx(middle + before) + xlogx(middle)
            for total, more in ((between.sum(axis=1), after.sum() + itself), (between.sum(axis=0), before.sum() + itself)):
                gain -= xlogx(total + more) - xlogx(total)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            if new != old:
                moved += 1
                own[t] = new
                right[:, old] -= counts[:, t]
                right[:, new] += counts[:, t]
                left[:, old] -= counts[t]
                left[:, new] += counts[t]
        if not moved:
            break
    return own


def best_classes(before: np.ndarray, after: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class in which each word and its neighbours are likeliest, other words staying where they are.

    `before` and `after` count the classes of the words before and after each word (row).
    """
    logs = np.log(between + SMOOTHING)
    follows = logs - np.log(between.sum(axis=0) + SMOOTHING * len(between))
    leads = logs - np.log(between.sum(axis=1, keepdims=True) + SMOOTHING * len(between))
    return 1 + (before @ follows + after @ leads.T)[:, 1:].argmax(axis=1)


def move_words(texts: DataFrame, vocabulary: Vocabulary, classes: Classes, buckets: int) -> DataFrame:
    """One round of exchange for all words at once.

    Returns one row per bucket of word hashes: its words with counts and new classes,
    packed; the places and new classes of its shared words; and how often each new class follows
    each old one, with the number of distinct words in each class and of occurrences of clustered words behind.
    """
    shared = share(texts.sparkSession, (vocabulary, classes))

    def gather_neighbours(batches):
        held, size = [], 0

        def flush():
            hashes, ending, before, after = (np.concatenate(x) for x in zip(*held))
            held.clear()
            keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            slots = np.concatenate([place * 2 * CLASSES + before, place * 2 * CLASSES + CLASSES + after])
            slots, n = np.unique(slots, return_counts=True)
            ends = np.searchsorted(slots, np.arange(len(keys) + 1) * 2 * CLASSES)
            slots, n = (slots % (2 * CLASSES)).astype(np.uint8), n.astype(np.uint32)
            at, rows = 0, []
            for bucket, own, kind in blocks.split(keys, buckets, ending[first]):
                a, b = ends[at], ends[at + len(own)]
                sizes = np.diff(ends[at : at + len(own) + 1])
                head = np.concatenate([[len(own)], own.view(np.int64), kind, sizes]).astype(np.int64)
                rows.append((bucket, 0, head.tobytes() + n[a:b].tobytes() + slots[a:b].tobytes()))
                at += len(own)
            return blocks.packed(rows)

        for batch in batches:
            vocabulary, classes = shared()
            words, ending = _read(batch.column(0))
            at, known = _find(vocabulary, words.hashes)
            sequence = _sequence(words, _pick(classes.own, at, known, classes.of_ending[ending]))
            place = np.flatnonzero(_sequence(words, np.ones(len(ending), np.int64)))
            held.append((words.hashes, ending, sequence[place - 1], sequence[place + 1]))
            size += len(ending)
            if size > _TOKENS_AT_ONCE:
                yield flush()
                size = 0
        if size:
            yield flush()

    def merge(bucket, payloads):
        vocabulary, classes = shared()
        parts = []
        for _, payload in payloads:
            n = int(np.frombuffer(payload, np.int64, 1)[0])
            head = np.frombuffer(payload, np.int64, 3 * n, 8).reshape(3, n)
            size, start = int(head[2].sum()), 8 + 24 * n
            parts.append((*head, np.frombuffer(payload, np.uint32, size, start), np.frombuffer(payload, np.uint8, size, start + 4 * size)))
        words, ending, sizes, n, slots = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        keys, first, place = np.unique(words.view(np.uint64), return_index=True, return_inverse=True)
        owner, left = np.repeat(place.astype(np.int32), sizes), slots < CLASSES
        counts = np.bincount(owner[left], n[left], len(keys)).astype(np.int64)
        at, known = _find(vocabulary, keys)
        old = _pick(classes.own, at, known, classes.of_ending[ending[first]])
        own = old.copy()
        settled = _pick(vocabulary.types, at, known, np.full(len(keys), TYPES)) <= FREQUENT
        moving = np.flatnonzero((counts >= CLUSTERED) & ~settled)
        for i in range(0, len(moving), _WORDS_AT_ONCE):
            some = moving[i : i + _WORDS_AT_ONCE]
            row = np.full(len(keys), -1)
            row[some] = np.arange(len(some))
            mine = np.flatnonzero(row[owner] >= 0)
            near = np.bincount(row[owner[mine]] * 2 * CLASSES + slots[mine], n[mine], len(some) * 2 * CLASSES)
            near = near.reshape(len(some), 2 * CLASSES)
            own[some] = best_classes(near[:, :CLASSES], near[:, CLASSES:], classes.between)
        between = np.bincount(slots[left].astype(np.int64) * CLASSES + own[owner[left]], n[left], CLASSES**2)
        last = slots == CLASSES  # the end of a text follows
        between[::CLASSES] = np.bincount(old[owner[last]], n[last], CLASSES)
        clustered = counts[(counts >= CLUSTERED) | settled].sum()
        totals = np.concatenate([between, np.bincount(own, minlength=CLASSES), [clustered]])
        columns = [
            pa.array([bucket], pa.int32()),
            pa.array([0], pa.int32()),
            pa.array([keys.tobytes() + counts.tobytes() + own.astype(np.int64).tobytes()], pa.binary()),
            pa.array([np.stack([at[known], own[known]]).astype(np.int64).tobytes()], pa.binary()),
            pa.array([totals.astype(np.int64).tobytes()], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "kind", "payload", "shared", "totals"])

    schema = f"{blocks.SCHEMA}, shared binary, totals binary"
    return blocks.gather(texts.mapInArrow(gather_neighbours, blocks.SCHEMA), buckets, merge, schema)


def train(documents: DataFrame, usable: Column, shared_words: int = SHARED_WORDS, rounds: int = ROUNDS) -> tuple[Model, DataFrame]:
    """Gathers the model from all `usable` documents: the model, and the table of all words with counts and classes."""
    texts = documents.where(usable).select("text")
    length, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), (length or 0) // BUCKET_TEXT + 1)
    vocabulary = _vocabulary(count_words(texts, buckets), shared_words)
    frequent = vocabulary.types <= FREQUENT
    neighbours = count_neighbours(texts, Vocabulary(*(x[frequent] for x in vocabulary)))
    of_type = exchange(neighbours)
    member = np.eye(CLASSES)[of_type]
    own = of_type[vocabulary.types]
    classes = Classes(own, own, of_type[1 + FREQUENT :], member.T @ neighbours @ member)
    size = CLASSES**2 + CLASSES + 1

    def add(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.frombuffer(packed.as_buffer(), np.int64)
        yield _nonzero(total)

    for _ in range(rounds):
        words = stored(move_words(texts, vocabulary, classes, buckets), "word-classes")
        totals = _add_up(words.select("totals").mapInArrow(add, blocks.SCHEMA), size)
        between = totals[: CLASSES**2].reshape(CLASSES, CLASSES)
        between[0, 0] = rows - between[0, 1:].sum()  # texts without words
        own = classes.own.copy()
        for packed in words.select("shared").toArrow().column(0):
            at, new = np.frombuffer(packed.as_buffer(), np.int64).reshape(2, -1)
            own[at] = new
        classes = Classes(classes.own, own, classes.of_ending, between)
    overall = (between.sum(axis=0) + SMOOTHING) / (between.sum() + SMOOTHING * CLASSES)
    follows = np.log10((between + overall) / (between.sum(axis=1, keepdims=True) + 1))
    distinct, in_words = totals[CLASSES**2 : -1], between[:, 1:].sum()
    # Within a class, all unseen words together count like one more word.
    within = -np.log10(between.sum(axis=0) + SMOOTHING * (distinct + 1))
    model = Model(
        tokens=int(in_words) + rows,
        distinct=int(distinct.sum()) + (rows > 0),
        texts=rows,
        buckets=buckets,
        vocabulary=vocabulary,
        classes=classes,
        follows=follows,
        within=within,
        clustered=float(totals[-1] / max(1, in_words)),
    )
    return model, words


def score(documents: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """log10 probability of every whole text under the model.

    Returns doc_id, n_tokens (words and the end), n_known (those that occur in the
    corpus), train_tokens, base_score (by smoothed word frequencies alone), score, and
    perplexity per token. A null or empty text is just its end. Every row is scored by its
    own text, also if its doc_id is null or repeated.
    """
    shared = share(documents.sparkSession, model)
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    end = math.log10(model.texts + SMOOTHING)

    def places(column: pa.Array):
        """Words, which of them are shared and where, and the classes before them and of their endings."""
        model = shared()
        words, ending = _read(column)
        at, known = _find(model.vocabulary, words.hashes)
        by_ending = model.classes.of_ending[ending]
        before = _sequence(words, _pick(model.classes.before, at, known, by_ending))
        place = np.flatnonzero(_sequence(words, np.ones(len(ending), np.int64)))
        return words, at, known, by_ending, before, before[place - 1]

    def common(batch: pa.RecordBatch) -> dict:
        model = shared()
        words, at, known, by_ending, before, previous = places(batch.column("text"))
        base = np.log10(_pick(model.vocabulary.counts, at, known, np.zeros(len(known))) + SMOOTHING)
        own = _pick(model.classes.own, at, known, by_ending)
        steps = model.follows[previous, own] + model.within[own] + base
        ends = words.bounds + np.arange(len(words.bounds))  # each text has one token more than words
        return {
            "n_tokens": np.diff(ends),
            "n_known": sums(known.astype(np.int64), words.bounds) + (model.texts > 0),
            "base": sums(np.where(known, base, 0.0), words.bounds) + end,
            "model": sums(np.where(known, steps, 0.0), words.bounds) + model.follows[before[ends[1:] - 1], 0],
        }

    def rare(batches):
        for batch in batches:
            words, _, known, by_ending, _, previous = places(batch.column(1))
            keys = np.repeat(batch.column(0).to_numpy(), np.diff(words.bounds))
            parts = blocks.split(words.hashes[~known], shared().buckets, keys[~known], (previous * CLASSES + by_ending)[~known])
            yield blocks.packed([(i, 1, w.tobytes() + k.tobytes() + c.astype(np.int64).tobytes()) for i, w, k, c in parts])

    def look_up(_, payloads):
        model = shared()
        table = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        found = []
        for kind, payload in payloads:
            first, second, third = np.frombuffer(payload, np.int64).reshape(3, -1)
            if kind == 0:
                table = Vocabulary(first.view(np.uint64), second, third)
                continue
            at, known = _find(table, first.view(np.uint64))
            n = _pick(table.counts, at, known, np.zeros(len(at), np.int64))
            own = _pick(table.types, at, known, third % CLASSES)
            base = np.log10(n + SMOOTHING)
            keys, place = np.unique(second, return_inverse=True)
            steps = model.follows[third // CLASSES, own] + model.within[own] + base
            found.append((keys, np.bincount(place, n > 0), np.bincount(place, base), np.bincount(place, steps)))
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            columns[1] = columns[1].astype(np.int64)
            for i in range(0, len(columns[0]), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 10_000]) for c in columns], names=["key", "known", "log", "steps"])

    fields = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "model": pa.float64()}
    scored = annotate(texts, common, fields, keep=["doc_id", "row_key"])
    pairs = texts.select("row_key", "text").mapInArrow(rare, blocks.SCHEMA).unionByName(words.select("bucket", "kind", "payload"))
    others = blocks.gather(pairs, model.buckets, look_up, "key long, known long, log double, steps double")
    others = others.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("known", "log", "steps")))
    copies = F.count("*").over(Window.partitionBy("row_key"))  # equal rows were looked up together
    more = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    scale = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return (
        scored.withColumn("copies", copies)
        .join(others, F.col("row_key") == F.col("key"), "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + more("known")).cast("long").alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + more("log") - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
            (F.col("model") + more("steps")).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
