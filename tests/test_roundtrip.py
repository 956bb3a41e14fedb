"""Written outputs read back unchanged; reruns replace rather than append."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from paireval import jobs
from paireval.plans.evaluation import ROW_COLUMNS, export_predictions_csv, metrics_store_roundtrip


def test_csv_export_keeps_awkward_texts_exactly(spark, out_dir):
    # Made-up prediction rows whose texts hold commas, quotes, tabs, newlines,
    # leading spaces, Odia and an empty string.
    texts = ['a, "b"', "tab\there", "line\nbreak\r\nx", "  lead", "ଓଡ଼ିଆ ୋ", "", None]
    rows = [
        (1, "test", i, t, t, 0, "entailment", 1, "neutral", False, 0.1 + i / 100, 0.2, 0.7 - i / 100)
        for i, t in enumerate(texts)
    ]
    schema = (
        "run_id bigint, split string, example_id bigint, premise string, hypothesis string, gold_label_id int, "
        "gold_label string, pred_label_id int, pred_label string, correct boolean, prob_entailment double, "
        "prob_neutral double, prob_contradiction double"
    )
    df = spark.createDataFrame(rows, schema).select(*ROW_COLUMNS)
    back = export_predictions_csv(spark, df, out_dir)
    assert_same_rows(back, df.toPandas(), tol=0.0)
    again = export_predictions_csv(spark, df, out_dir)
    assert again.count() == len(rows)
    assert os.path.isdir(os.path.join(out_dir, "predictions_csv", "run_id=1", "split=test"))


def test_exported_predictions_equal_the_evaluation_rows(spark, out_dir):
    root = data_dir("odd")
    back = jobs.export_predictions_csv(spark, root, out_dir=out_dir)
    direct = jobs.evaluate_run_on_splits(spark, root, out_dir=os.path.join(out_dir, "eval"))
    assert_same_rows(back, direct.toPandas(), tol=0.0)


def test_metrics_store_rerun_overwrites_same_run_and_split(spark, out_dir):
    root = data_dir("sf0.01")
    t = jobs.Tables(spark, root)
    first = metrics_store_roundtrip(spark, jobs.scored(t), out_dir).toPandas()
    second = metrics_store_roundtrip(spark, jobs.scored(t), out_dir)
    assert_same_rows(second, first)
    assert os.path.isdir(os.path.join(out_dir, "metrics_store", "split=test"))


def test_ingest_rerun_replaces_outputs(spark, out_dir):
    root = data_dir("odd")
    first = jobs.ingest_benchmark_splits(spark, root, out_dir=out_dir).count()
    second = jobs.ingest_benchmark_splits(spark, root, out_dir=out_dir).count()
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    total = jobs.Tables(spark, root).pairs().count()
    assert first == second
    assert second + quarantine.count() == total
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"label", "empty_text"}


def test_metrics_store_replaces_only_the_rewritten_run(spark, out_dir):
    root = data_dir("sf0.01")
    t = jobs.Tables(spark, root)
    scored = jobs.scored(t)
    full = metrics_store_roundtrip(spark, scored, out_dir).toPandas()
    one_run = int(full["run_id"].min())
    again = metrics_store_roundtrip(spark, scored.filter(F.col("run_id") == one_run), out_dir)
    assert_same_rows(again, full)
