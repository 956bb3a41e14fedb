"""The saved classifier, datasets without some split, and leaked native records."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paireval import jobs
from paireval.operators.pairs import canonical_pairs
from paireval.plans.training import train_pair_classifier
from paireval.sources.tables import read_table


def test_every_test_row_is_predicted(spark, out_dir):
    pairs = read_table(spark, data_dir("sf0.001"), "pairs")
    some = [r.dataset_id for r in pairs.select("dataset_id").distinct().orderBy("dataset_id").limit(2).collect()]
    kept = pairs.filter(~((F.col("dataset_id") == some[0]) & (F.col("split") == "validation")))
    kept = kept.filter(~((F.col("dataset_id") == some[1]) & (F.col("split") == "train")))
    accepted, _ = canonical_pairs(kept)
    want = {r.pair_id for r in accepted.filter("split = 'test'").collect()}
    got = train_pair_classifier(spark, kept, out_dir).collect()
    assert {r.pair_id for r in got} == want and len(got) == len(want)
    assert all(r.prob == pytest.approx(1 / 3) for r in got if r.dataset_id == some[1])


def test_saved_classifier_predicts_as_before(spark, out_dir):
    root = data_dir("sf0.01")
    trained = {r.pair_id: r.pred_label for r in jobs.train_pair_classifier(spark, root, f"{out_dir}/a").collect()}
    scores = jobs.score_saved_classifier(spark, root, f"{out_dir}/b").collect()
    rows = spark.read.parquet(f"{out_dir}/b/predictions").collect()
    test = [r for r in rows if r.split == "test"]
    assert {r.pair_id: r.predicted_label for r in test}.items() <= trained.items()
    for s in scores:
        for split, n, accuracy in (("test", s.n_test, s.test_accuracy), ("native", s.n_native, s.native_accuracy)):
            own = [r.label == r.predicted_label for r in rows if r.dataset_id == s.dataset_id and r.split == split]
            assert len(own) == n
            assert accuracy == (pytest.approx(100 * sum(own) / n) if n else None)


def test_class_scores_agree_with_predictions(spark, out_dir):
    root = data_dir("odd")
    trained = {r.pair_id: r for r in jobs.train_pair_classifier(spark, root, f"{out_dir}/a").collect()}
    scores = jobs.saved_classifier_logits(spark, root, f"{out_dir}/b").collect()
    assert {r.split for r in scores} == {"validation", "test", "native"}
    for r in scores:
        odds = [math.exp(x) for x in r.logits]
        assert sum(odds) == pytest.approx(1)
        if r.split == "test":
            assert r.logits.index(max(r.logits)) == trained[r.example_id].pred_label
            assert max(odds) == pytest.approx(trained[r.example_id].prob)
