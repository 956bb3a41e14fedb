"""One checkpoint per run in short-form scores, sizes of missing splits, the script check and strict labels."""

from __future__ import annotations

import os

import pytest

from paireval import jobs
from paireval.operators import compare
from paireval.plans.outputs import read_parquet
from paireval.sources import files


def test_one_checkpoint_scores_both_sets(spark):
    rows = [(1, 10, "test", 1), (1, 20, "test", 0), (1, 30, "native", 1), (1, 20, "native", 1), (2, 5, "native", 0), (2, 7, "native", 1)]
    scored = spark.createDataFrame(rows, "run_id long, step long, split string, pred int").selectExpr("*", "1 AS gold")
    found = compare.test_and_native(compare.rows_of_one_checkpoint(scored, scored)).collect()
    assert sorted((r.run_id, r.n_test, r.test_accuracy, r.n_native, r.native_accuracy) for r in found) == [
        (1, 1, 0.0, 1, 100.0),
        (2, 0, None, 1, 100.0),
    ]


def test_empty_splits_show_their_expected_size(spark):
    runs = spark.createDataFrame([(1, 1), (2, 2)], "run_id long, dataset_id long")
    datasets = spark.createDataFrame([(1, 70.0, 1.0)], "dataset_id long, published_accuracy double, tolerance_points double")
    pairs = spark.createDataFrame([(1, "train")] * 3, "dataset_id long, split string")
    expected = spark.createDataFrame([(1, "train", 9), (1, "test", 10)], "dataset_id long, split string, expected_rows long")
    short = spark.createDataFrame([], "run_id long, test_accuracy double, native_accuracy double")
    log = spark.createDataFrame([], "run_id long, step long, epoch double, eval_accuracy double, eval_macro_f1 double, eval_loss double, weights_kept boolean, logged_at timestamp")
    found = compare.scorecard(runs, datasets, pairs, expected, short, log).collect()
    assert sorted((r.run_id, r.train_rows, r.validation_rows, r.test_rows) for r in found) == [(1, 3, None, 10), (2, None, None, None)]


def test_verdicts_are_written_before_they_stop_a_job(spark, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    with pytest.raises(jobs.leakage_ops.ContaminationError):
        jobs.contamination_verdict(spark, root, enforce=True, out_dir=out_dir)
    assert read_parquet(spark, f"{out_dir}/verdicts").where("verdict = 'FAIL'").count() > 0


def test_fractional_labels_are_refused(spark, out_dir):
    path = f"{out_dir}/test.parquet"
    spark.createDataFrame([("a", "b", 1.7), ("a", "b", 1.0)], "premise string, hypothesis string, label double").write.parquet(path)
    with pytest.raises(files.LabelRangeError, match="1.7"):
        files.load_benchmark_splits(spark, {"test": path})
