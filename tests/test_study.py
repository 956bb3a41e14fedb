"""The whole study gives the audit's verdicts, the saved model's scores and the targets' distances."""

from __future__ import annotations

import os

import pytest

from paireval import jobs
from paireval.plans.outputs import read_parquet


def test_study_agrees_with_its_parts(spark, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.dataset_id: r for r in jobs.reproduce_benchmark(spark, root, out_dir=f"{out_dir}/a").collect()}
    audit = jobs.dataset_integrity_audit(spark, root, out_dir=f"{out_dir}/b").where("check = 'verdict'").collect()
    assert {d: r.audit_passed for d, r in found.items()} == {r.dataset_id: r.passed for r in audit}
    scores = {r.dataset_id: r for r in jobs.score_saved_classifier(spark, root, f"{out_dir}/c").collect()}
    targets = {r.dataset_id: r for r in spark.read.parquet(f"{root}/datasets.parquet").collect()}
    assert set(found) == set(targets) and scores
    for d, r in found.items():
        assert r.target == targets[d].published_accuracy
        assert r.difference == (None if None in (r.test_accuracy, r.target) else pytest.approx(r.test_accuracy - r.target))
        if d in scores:
            assert (r.n_test, r.test_accuracy, r.n_native, r.native_accuracy) == tuple(scores[d])[1:5]
        else:
            assert r.test_accuracy is None and r.native_accuracy is None
    written = read_parquet(spark, f"{out_dir}/a/candidates").groupBy("dataset_id").agg({"accuracy": "max"}).collect()
    assert all(found[d].validation_accuracy == pytest.approx(100 * best) for d, best in written)
