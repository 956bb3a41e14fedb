"""Learnt merges against a plain version that recounts every pair, and the way back from symbols to text."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paireval.operators import subwords
from paireval.plans.vocabulary import learn_vocabulary

TEXTS = ["aaa aaaa aa banana", "ab abab aba", "ক্ষি ক্ষ 😀😀 é", ""]


def _plain(texts, most):
    words = [list(w) for t in texts for w in t.split()]
    found = []
    while len(found) < most:
        counts = Counter(p for w in words for p in zip(w, w[1:]))
        if not counts or max(counts.values()) < 2:
            break
        (a, b), n = min(counts.items(), key=lambda x: (-x[1], x[0]))
        found.append((a, b, n))
        for i, w in enumerate(words):
            new = []
            while w:
                size = 2 if w[:2] == [a, b] else 1
                new.append("".join(w[:size]))
                w = w[size:]
            words[i] = new
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ka", "ri", "th", "e", "o", "ing"]) for _ in range(rng.randrange(1, 5)))
    return TEXTS * 2 + [" ".join(word() for _ in range(30)) for _ in range(60)]


@pytest.mark.parametrize("per_pass, predicting", [(250, 50_000), (7, 40)])
def test_merges(spark, texts, per_pass, predicting):
    words = subwords.word_counts(spark.createDataFrame([(t,) for t in texts], "t string").repartition(3), "t")
    assert subwords.learn_merges(words, 60, per_pass, predicting) == _plain(texts, 60)


def test_all_merges_of_a_small_corpus_and_of_none(spark, out_dir):
    rows = spark.createDataFrame([(t, t) for t in TEXTS], "premise string, hypothesis string")
    found = learn_vocabulary(spark, rows, 1000, out_dir).collect()
    assert [(r.left_symbol, r.right_symbol, r.occurrences) for r in sorted(found)] == _plain(TEXTS * 2, 1000)
    assert learn_vocabulary(spark, rows.limit(0), 1000, f"{out_dir}/none").count() == 0
    symbols = {r.symbol for r in spark.read.parquet(f"{out_dir}/first_symbols").collect()}
    assert symbols == {c for t in TEXTS for c in t if c != " "}


def test_texts_come_back_from_their_symbols(spark, texts):
    merges = [(a, b) for a, b, _ in _plain(texts, 80)]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "unseen wörds kathing"]], "t string")
    for t, symbols in rows.select("t", subwords.encode(rows.t, merges)).collect():
        assert t is None and symbols is None or "".join(symbols) == t
    assert any(len(s) > 2 for s in symbols)
