"""Subword units by byte-pair merging, exact over all words of a corpus.

Each merge joins the pair of neighbouring symbols that occurs most often, so it depends on all
before it. Instead of one pass over the words per merge, a bounded set of the most frequent words
predicts the next merges, and one pass over all words counts what each of them changes. Merges up to the
first wrong guess hold, and the next pass starts with the right choice in its place, which the counts then show.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTING_WORDS = 50_000
MERGES_PER_PASS = 250

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SplitWords:
    """Words as symbols, with the pairs of neighbours in them."""

    def __init__(self, words: list[str], counts: list[int]):
        self.words, self.counts = [list(word) for word in words], counts
        self.places = defaultdict(set)
        for i, word in enumerate(self.words):
            for pair in zip(word, word[1:]):
                self.places[pair].add(i)

    def pair_counts(self) -> dict:
        totals = defaultdict(int)
        for word, n in zip(self.words, self.counts):
            for pair in zip(word, word[1:]):
                totals[pair] += n
        return totals

    def merge(self, left: str, right: str) -> dict:
        """Joins the pair everywhere, from left to right in each word, and returns how the counts of pairs change."""
        changes = defaultdict(int)
        for i in self.places.pop((left, right), ()):
            old, new, at = self.words[i], [], 0
            while at < len(old):
                both = at + 1 < len(old) and old[at] == left and old[at + 1] == right
                new.append(left + right if both else old[at])
                at += 2 if both else 1
            for pair in zip(old, old[1:]):
                changes[pair] -= self.counts[i]
            for pair in zip(new, new[1:]):
                changes[pair] += self.counts[i]
                self.places[pair].add(i)
            self.words[i] = new
        return changes


def best_pair(totals: dict) -> tuple | None:
    """The most frequent pair of at least two occurrences, the smallest one on ties."""
    most = max(totals.values(), default=0)
    return min(pair for pair, n in totals.items() if n == most) if most > 1 else None


def add_changes(totals: dict, changes: dict) -> None:
    for pair, change in changes.items():
        totals[pair] = totals.get(pair, 0) + change
        if not totals[pair]:
            del totals[pair]


def word_counts(texts: DataFrame, *columns: str) -> DataFrame:
    """(word, n) of all words in canonical text columns, which single spaces separate."""
    words = F.explode(F.concat(*[F.split(c, " ") for c in columns])).alias("word")
    return texts.select(words).groupBy("word").agg(F.count("*").alias("n")).filter("word != ''")


def count_changes(words: DataFrame, done: list, guessed: list) -> DataFrame:
    """(step, left, right, change) over all words: what each guessed merge changes after those done.

    Without merges done, step 0 holds the first counts. Each batch of words is merged on its own; only sums leave it.
    """

    def run(batches):
        for batch in batches:
            own = SplitWords(batch.column("word").to_pylist(), batch.column("n").to_pylist())
            steps = [] if done else [(0, own.pair_counts())]
            for pair in done:
                own.merge(*pair)
            steps += [(i, own.merge(*pair)) for i, pair in enumerate(guessed, 1)]
            rows = [(i, *pair, change) for i, changes in steps for pair, change in changes.items() if change]
            kinds = (pa.int32(), pa.string(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["step", "left", "right", "change"])

    changes = words.select("word", "n").mapInArrow(run, "step int, left string, right string, change long")
    return changes.groupBy("step", "left", "right").agg(F.sum("change").alias("change"))


def learn_merges(words: DataFrame, most: int, per_pass: int = MERGES_PER_PASS, predicting: int = PREDICTING_WORDS) -> list:
    """Up to `most` merges (left, right, occurrences) of the words in `word_counts`, in order.

    The driver holds counts of pairs of symbols, whose number doesn't grow with the text but with the alphabet and `most`.
    """
    common = words.orderBy(F.desc("n"), "word").limit(predicting).collect()
    totals: dict = {}
    learnt: list = []
    while len(learnt) < most:
        done = [(left, right) for left, right, _ in learnt]
        sample = SplitWords([r.word for r in common], [r.n for r in common])
        for pair in done:
            sample.merge(*pair)
        expected = dict(totals) or sample.pair_counts()
        guessed: list = []
        while len(guessed) < min(per_pass, most - len(learnt)) and (pair := best_pair(expected)):
            guessed.append(pair)
            add_changes(expected, sample.merge(*pair))
            expected.pop(pair, None)
        changes = defaultdict(dict)
        for row in count_changes(words, done, guessed).collect():
            changes[row.step][row.left, row.right] = row.change
        totals = totals or changes[0]
        for step, guess in enumerate(guessed, 1):
            if best_pair(totals) != guess:  # the next pass starts with the right one
                break
            learnt.append((*guess, totals[guess]))
            add_changes(totals, changes[step])
        if not best_pair(totals):
            break
    return learnt


def encode(text: Column, merges: list) -> Column:
    """The subword symbols of a canonical text, as an array; spaces are symbols, so that joining gives back the text."""
    ranks = {(left, right): i for i, (left, right) in enumerate(merges)}

    @F.pandas_udf("array<string>")
    def split(texts):
        known: dict = {}

        def symbols(word: str) -> list:
            if word not in known:
                own = SplitWords([word], [1])
                while pairs := [p for p in zip(own.words[0], own.words[0][1:]) if p in ranks]:
                    own.merge(*min(pairs, key=ranks.get))
                known[word] = own.words[0]
            return known[word]

        def whole(text):
            found = []
            for i, word in enumerate(text.split(" ")):
                found += [" "] * (i > 0) + symbols(word)
            return found

        return texts.map(lambda t: None if t is None else whole(t))

    return split(text)
