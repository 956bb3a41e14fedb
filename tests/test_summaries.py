"""Stored delivery summaries, score intervals and guesses from the hypothesis alone."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from math import log

import brute_force as bf
import numpy as np
import pytest
from pyspark.sql import functions as F

from paireval import jobs
from paireval.operators import intervals
from paireval.plans.growing_profile import add_deliveries, stored_profile
from paireval.sources.tables import read_table


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_profile_from_summaries(spark, out_dir):
    root = _folder("sf0.01")
    pairs, datasets = read_table(spark, root, "pairs"), read_table(spark, root, "datasets")
    dealt = pairs.withColumn("delivery", (F.col("pair_id") % 3).cast("int"))
    for number in (2, 0, 1, 0):  # out of order, and one sent again
        add_deliveries(dealt.filter(F.col("delivery") == number), datasets, out_dir + "/s")
    found = {(r.dataset_id, r.split): r for r in stored_profile(spark, out_dir + "/s").collect()}
    texts, keys, deliveries = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in bf.table(root, "pairs"):
        group = r["dataset_id"], r["split"]
        texts[group] += 1
        deliveries[group].add(r["pair_id"] % 3)
        pair = bf.canonical(r["premise"]), bf.canonical(r["hypothesis"])
        if None not in pair:
            keys[group].add(pair)
    medians = {(r.dataset_id, r.split): r.median_ratio for r in jobs.script_profile_full(spark, root).collect()}
    assert set(found) == set(texts)
    for group, r in found.items():
        assert (r["rows"], r.deliveries) == (texts[group], len(deliveries[group]))
        assert r.unique_pairs == pytest.approx(len(keys[group]), rel=0.02)
        assert r.median_ratio == pytest.approx(medians[group], abs=0.02)
        if group[1] == "train":
            assert r.train_overlap is None
        else:
            trained = keys[group[0], "train"]
            assert r.train_overlap == pytest.approx(len(keys[group] & trained), abs=0.02 * len(keys[group] | trained))


def test_intervals_match_drawing_examples(spark):
    rng = np.random.default_rng(1)
    gold = rng.integers(0, 3, 600)
    pred = np.where(rng.random(600) < 0.7, gold, rng.integers(0, 3, 600))
    sets = {"test": (gold[:350], pred[:350]), "native": (gold[350:], pred[350:])}
    rows = [(7, s, *(int(((g == i) & (p == j)).sum()) for i in range(3) for j in range(3))) for s, (g, p) in sets.items()]
    rows.append((8, "test", 0, 0, 0, 0, 5, 0, 0, 0, 0))
    schema = "run_id long, split string, " + ", ".join(f"c{i}_{j} long" for i in range(3) for j in range(3))
    found = {(r.run_id, r.metric): r for r in intervals.score_intervals(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {(7, "test_macro_f1"), (7, "native_macro_f1"), (7, "gap"), (8, "test_macro_f1")}
    assert found[8, "test_macro_f1"][2:] == (1.0, 1.0, 1.0)
    right = lambda s, rows: 100 * np.mean(sets[s][0][rows] == sets[s][1][rows])
    drawn = [right("test", rng.integers(0, 350, 350)) - right("native", rng.integers(0, 250, 250)) for _ in range(20_000)]
    gap = found[7, "gap"]
    assert gap.value == pytest.approx(right("test", slice(None)) - right("native", slice(None)))
    low, high = np.percentile(drawn, [1, 4]), np.percentile(drawn, [96, 99])
    assert low[0] <= gap.low <= low[1] and high[0] <= gap.high <= high[1]


def test_interval_values_are_the_metrics(spark):
    root = _folder("sf0.001")
    short = {r.run_id: r.gap for r in jobs.predict_test_and_native(spark, root, show_reports=False).collect()}
    for r in jobs.score_intervals(spark, root).collect():
        assert r.low <= r.high
        assert r.metric != "gap" or r.value == pytest.approx(short[r.run_id])


def test_guesses_from_the_hypothesis(spark):
    root = _folder("sf0.001")
    canonical = [(r["dataset_id"], r["split"], bf.canonical(r["premise"]), bf.canonical(r["hypothesis"]), r["label"]) for r in bf.table(root, "pairs")]
    rows = [(d, s, set(h.split()), y) for d, s, p, h, y in canonical if p and h and y in (0, 1, 2)]
    rows += [(d, "native_test", set(h.split()), y) for _, d, p, h, y in bf.native_records(root).values()]
    n, having = defaultdict(Counter), defaultdict(Counter)
    for d, s, words, y in rows:
        if s == "train":
            n[d][y] += 1
            having[d].update((w, y) for w in words)
    want = defaultdict(list)
    for d, s, words, y in rows:
        if d in n and s in ("test", "native_test"):
            known = [w for w in words if any(having[d][w, c] for c in range(3))]
            score = [log(n[d][c] + 1) + sum(log((having[d][w, c] + 1) / (n[d][c] + 2)) for w in known) for c in range(3)]
            guess = next(c for c in range(3) if score[c] > max(score) - 1e-9)
            want[d, s].append((guess == y, max(range(3), key=lambda c: (n[d][c], -c)) == y))
    found = {(r.dataset_id, r.split): r for r in jobs.hypothesis_only_baseline(spark, root).collect()}
    assert set(found) == set(want)
    for key, own in want.items():
        accuracy, majority = (100 * sum(x) / len(own) for x in zip(*own))
        assert tuple(found[key])[2:] == (len(own), pytest.approx(accuracy), pytest.approx(majority))
