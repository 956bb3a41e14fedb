"""Metrics on the published confusion matrices and edge matrices."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paireval.operators import metrics

BENCHMARK = [[1141, 348, 181], [161, 1311, 198], [70, 284, 1316]]
NATIVE = [[62, 21, 5], [2, 84, 2], [8, 2, 78]]
SKEWED = [[8, 2, 0], [1, 1, 0], [0, 0, 0]]


def scored_from(spark, matrices: dict):
    rows = []
    for (run, split), matrix in matrices.items():
        for gold, line in enumerate(matrix):
            for pred, n in enumerate(line):
                logits = [0.0, 0.0, 0.0]
                logits[pred] = 1.0
                rows += [(run, 1, split, gold, pred, logits)] * n
    return spark.createDataFrame(rows, "run_id bigint, step bigint, split string, gold int, pred int, logits array<double>")


@pytest.fixture(scope="module")
def counts(spark):
    scored = scored_from(spark, {(1, "test"): BENCHMARK, (1, "native"): NATIVE, (2, "test"): SKEWED})
    return metrics.class_counts(scored).cache()


def _by(df, **where):
    cond = None
    for k, v in where.items():
        c = F.col(k) == v
        cond = c if cond is None else cond & c
    return df.filter(cond).collect()


def test_published_accuracies(counts):
    acc = metrics.accuracy(counts)
    assert math.isclose(_by(acc, run_id=1, split="test")[0].accuracy, 75.20958083832335, rel_tol=1e-12)
    assert math.isclose(_by(acc, run_id=1, split="native")[0].accuracy, 84.84848484848484, rel_tol=1e-12)
    assert _by(acc, run_id=2, split="test")[0].accuracy == 75.0


def test_published_per_class_scores(counts):
    per_class = metrics.per_class_metrics(counts)
    bench = sorted(_by(per_class, run_id=1, split="test"), key=lambda r: r.label)
    assert [round(r.precision, 4) for r in bench] == [0.8316, 0.6747, 0.7764]
    assert [round(r.recall, 4) for r in bench] == [0.6832, 0.785, 0.788]
    assert [round(r.f1, 4) for r in bench] == [0.7502, 0.7257, 0.7822]
    native = sorted(_by(per_class, run_id=1, split="native"), key=lambda r: r.label)
    assert [round(r.f1, 4) for r in native] == [0.775, 0.8615, 0.9017]
    assert [r.support for r in native] == [88, 88, 88]
    assert [r.label_name for r in native] == ["entailment", "neutral", "contradiction"]


def test_macro_average_over_seen_classes(counts):
    avg = {(r.run_id, r.split, r.average): r for r in metrics.averaged_metrics(counts).collect()}
    bench = avg[(1, "test", "macro")]
    assert (round(bench.precision, 4), round(bench.recall, 4), round(bench.f1, 4)) == (0.7609, 0.7521, 0.7527)
    native = avg[(1, "native", "macro")]
    assert (round(native.precision, 4), round(native.recall, 4), round(native.f1, 4)) == (0.8546, 0.8485, 0.8461)
    assert round(avg[(2, "test", "macro")].f1, 4) == 0.6211
    assert round(avg[(2, "test", "weighted")].f1, 4) == 0.7684


def test_weighted_recall_equals_accuracy(counts):
    acc = {(r.run_id, r.split): r.accuracy for r in metrics.accuracy(counts).collect()}
    for r in metrics.averaged_metrics(counts).filter(F.col("average") == "weighted").collect():
        assert math.isclose(r.recall * 100, acc[(r.run_id, r.split)], rel_tol=1e-12)


def test_dense_matrix_sums_to_n(counts):
    cells = metrics.confusion_matrix(counts)
    skewed = _by(cells, run_id=2, split="test")
    assert len(skewed) == 9
    assert sum(r.n for r in skewed) == 12
    assert [r.n for r in sorted(skewed, key=lambda r: (r.gold, r.pred))] == [8, 2, 0, 1, 1, 0, 0, 0, 0]


def test_distribution_and_top_confusions(counts):
    dist = sorted(_by(metrics.prediction_distribution(counts), run_id=1, split="native"), key=lambda r: r.label)
    assert [(r.n_gold, r.n_pred) for r in dist] == [(88, 72), (88, 107), (88, 85)]
    top = sorted(_by(metrics.top_confusions(counts), run_id=1, split="native"), key=lambda r: r.rank)
    assert (top[0].gold, top[0].pred, top[0].n, top[0].support) == (0, 1, 21, 88)
    assert [r.rank for r in top] == [1, 2, 3]
    assert (top[1].gold, top[1].pred, top[1].n) == (2, 0, 8)


def test_accuracy_margin_for_small_native_set(counts):
    margin = _by(metrics.accuracy_margin(counts), run_id=1, split="native")[0]
    assert round(margin.margin, 2) == 4.33
    assert math.isclose(margin.low + margin.high, 2 * margin.accuracy, rel_tol=1e-12)


def test_log_loss_mean(counts):
    loss = _by(metrics.log_loss(counts), run_id=2, split="test")[0]
    right = -math.log(math.e / (math.e + 2))
    wrong = -math.log(1 / (math.e + 2))
    assert math.isclose(loss.log_loss, (9 * right + 3 * wrong) / 12, rel_tol=1e-12)
