"""Samples do not depend on partitioning, and plans stay in the JVM and prune."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir
from paireval import jobs
from paireval.operators.sampling import head_subset, seeded_sample
from paireval.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_seeded_sample_is_independent_of_partitioning(spark):
    pairs = read_table(spark, data_dir("sf0.1"), "pairs", "pair_id", "dataset_id", "split")
    a = seeded_sample(pairs, 50, 7)
    b = seeded_sample(pairs.repartition(13, "pair_id"), 50, 7)
    assert_same_rows(b, a.toPandas())
    counts = {(r.dataset_id, r.split): r["count"] for r in a.groupBy("dataset_id", "split").count().collect()}
    sizes = {(r.dataset_id, r.split): r["count"] for r in pairs.groupBy("dataset_id", "split").count().collect()}
    assert counts == {k: min(50, n) for k, n in sizes.items()}


def test_head_subset_takes_smallest_ids(spark):
    pairs = read_table(spark, data_dir("sf0.01"), "pairs")
    got = head_subset(pairs, 5)
    for r in got.groupBy("dataset_id").agg({"pair_id": "max"}).collect():
        smaller = pairs.filter(f"split = 'train' AND dataset_id = {r.dataset_id} AND pair_id <= {r['max(pair_id)']}").count()
        assert smaller == 5
    assert head_subset(pairs, 0).count() == pairs.filter("split = 'train'").count()


def test_no_python_in_pair_and_metric_plans(spark):
    root = data_dir("sf0.001")
    for job in (jobs.unique_pairs, jobs.duplicate_pairs, jobs.split_overlap, jobs.accuracy, jobs.prediction_table):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.label_distribution(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<dataset_id:bigint,split:string,label:bigint>" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.leaked_pairs(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(split" in plan or "PushedFilters: [IsNotNull(split), In(split" in plan
