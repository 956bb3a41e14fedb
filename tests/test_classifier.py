"""The grouped pair classifier: beats the majority class, never reads test
labels, is stable under repartitioning, and saves its chosen model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from paireval.operators.pairs import canonical_pairs
from paireval.plans.training import train_pair_classifier
from paireval.sources.tables import read_table


@pytest.fixture(scope="module")
def canonical(spark):
    accepted, _ = canonical_pairs(read_table(spark, data_dir("sf0.1"), "pairs"))
    return accepted.cache()


def _accuracy(pred, canonical):
    joined = pred.join(canonical.select("pair_id", "label"), "pair_id")
    return {
        r.dataset_id: r.acc
        for r in joined.groupBy("dataset_id").agg(F.avg((F.col("pred_label") == F.col("label")).cast("double")).alias("acc")).collect()
    }


def test_beats_the_majority_class_and_is_partition_stable(spark, canonical, out_dir, tmp_path):
    pred = train_pair_classifier(spark, canonical, out_dir)
    acc = _accuracy(pred, canonical)
    train_rows = {r.dataset_id: r["count"] for r in canonical.filter("split = 'train'").groupBy("dataset_id").count().collect()}
    test = canonical.filter("split = 'test'")
    majority = {
        r.dataset_id: r.share
        for r in test.groupBy("dataset_id", "label").count()
        .groupBy("dataset_id")
        .agg((F.max("count") / F.sum("count")).alias("share"))
        .collect()
    }
    big = [d for d, n in train_rows.items() if n >= 1000]
    assert big
    for d in big:
        assert acc[d] >= majority[d] + 0.10, (d, acc[d], majority[d])

    shuffled = train_pair_classifier(spark, canonical.repartition(7, "premise"), str(tmp_path / "again"))
    acc2 = _accuracy(shuffled, canonical)
    for d in big:
        assert abs(acc2[d] - acc[d]) <= 0.02
    assert pred.count() == test.count()
    probs = pred.agg(F.min("prob"), F.max("prob")).collect()[0]
    assert 0.0 < probs[0] <= probs[1] <= 1.0


def test_test_labels_never_matter(spark, canonical, out_dir, tmp_path):
    base = train_pair_classifier(spark, canonical, out_dir)
    scrambled = canonical.withColumn("label", F.when(F.col("split") == "test", (F.col("label") + 1) % 3).otherwise(F.col("label")))
    other = train_pair_classifier(spark, scrambled, str(tmp_path / "scrambled"))
    a = {r.pair_id: r.pred_label for r in base.collect()}
    b = {r.pair_id: r.pred_label for r in other.collect()}
    assert a == b


def test_model_is_saved_with_its_label_map(spark, canonical, out_dir):
    train_pair_classifier(spark, canonical.filter("dataset_id < 1005"), out_dir)
    assert {"feature_counts", "class_stats", "chosen"} <= set(os.listdir(os.path.join(out_dir, "model")))
    chosen = spark.read.parquet(os.path.join(out_dir, "model", "chosen")).collect()
    assert all(r.label_map == {0: "entailment", 1: "neutral", 2: "contradiction"} for r in chosen)
    candidates = spark.read.parquet(os.path.join(out_dir, "candidates"))
    assert set(candidates.columns) >= {"dataset_id", "alpha", "accuracy", "macro_f1"}
