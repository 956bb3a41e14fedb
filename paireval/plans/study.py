"""The whole study of every dataset: audit, training, scoring and the comparison with its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.operators.compare import within_tolerance
from paireval.operators.pairs import canonical_pairs
from paireval.plans.audit import run_integrity_audit
from paireval.plans.outputs import read_parquet, write_parquet
from paireval.plans.training import fit_and_save, score_saved_classifier


def reproduce_benchmark(
    spark: SparkSession,
    datasets: DataFrame,
    expected_sizes: DataFrame,
    pairs: DataFrame,
    files: DataFrame,
    native: DataFrame,
    out_dir: str,
    enforce: bool = False,
) -> DataFrame:
    """One row per dataset: audit verdict, sizes, validation, test and native accuracy, target and gap.

    The audit is written first; with `enforce`, a failed one raises AuditFailure before any training. The model is
    fitted on train and chosen on validation rows alone, saved, and then scores test rows and native
    records. Its predictions, class reports and confusion matrices are written beside the report.
    """
    report = run_integrity_audit(spark, datasets, expected_sizes, pairs, files, f"{out_dir}/audit", enforce=enforce)
    verdicts = report.filter(F.col("check") == "verdict").select("dataset_id", F.col("passed").alias("audit_passed"))
    fit_and_save(spark, pairs, out_dir)
    scores = score_saved_classifier(spark, pairs, native, f"{out_dir}/model", out_dir).select("dataset_id", "test_accuracy", "native_accuracy")
    chosen = read_parquet(spark, f"{out_dir}/model/chosen").select("dataset_id", "alpha")
    validation = read_parquet(spark, f"{out_dir}/candidates").join(chosen, ["dataset_id", "alpha"])
    split_rows = lambda split: F.count_if(F.col("split") == split)
    sizes = canonical_pairs(pairs)[0].groupBy("dataset_id").agg(split_rows("train").alias("train_rows"), split_rows("test").alias("n_test"))
    card = (
        datasets.select("dataset_id", F.col("published_accuracy").alias("target"), "tolerance_points")
        .join(verdicts, "dataset_id", "left")
        .join(sizes, "dataset_id", "left")
        .join(native.groupBy("dataset_id").agg(F.count("*").alias("n_native")), "dataset_id", "left")
        .join(validation.select("dataset_id", (100 * F.col("accuracy")).alias("validation_accuracy")), "dataset_id", "left")
        .join(scores, "dataset_id", "left")
        .fillna(0, ["train_rows", "n_test", "n_native"])
    )
    difference = F.col("test_accuracy") - F.col("target")
    result = card.select(
        "dataset_id",
        "audit_passed",
        "train_rows",
        "validation_accuracy",
        "n_test",
        "test_accuracy",
        "target",
        difference.alias("difference"),
        within_tolerance(difference, F.col("tolerance_points")).alias("within_tolerance"),
        "n_native",
        "native_accuracy",
        (F.col("test_accuracy") - F.col("native_accuracy")).alias("gap"),
    )
    write_parquet(result, f"{out_dir}/report")
    return read_parquet(spark, f"{out_dir}/report")
