"""Evaluation jobs: full prediction rows and metrics files per run and split,
the short-form scoring of test and native sets, the CSV export and the
metrics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators.compare import target_comparison
from paireval.operators.metrics import accuracy, class_counts, metrics_summary, per_class_metrics, confusion_matrix
from paireval.operators.scoring import prediction_table
from paireval.plans.outputs import read_csv, read_json, read_parquet, write_csv, write_json, write_parquet

EVALUATION_SPLITS = ["test", "native"]

ROW_COLUMNS = [
    "run_id", "split", "example_id", "premise", "hypothesis", "gold_label_id", "gold_label",
    "pred_label_id", "pred_label", "correct", *[f"prob_{n}" for n in LABEL_NAMES],
]
ROW_SCHEMA = (
    "example_id bigint, premise string, hypothesis string, gold_label_id int, gold_label string, "
    "pred_label_id int, pred_label string, correct boolean, "
    + ", ".join(f"prob_{n} double" for n in LABEL_NAMES)
    + ", run_id bigint, split string"
)
STORE_SCHEMA = "step bigint, n_examples bigint, accuracy double, macro_f1 double, split string, run_id bigint"


def chosen_step_rows(scored: DataFrame, splits: list = EVALUATION_SPLITS) -> DataFrame:
    """Scored rows of `splits` at each run's largest step for that split."""
    rows = scored.filter(F.col("split").isin(splits))
    latest = rows.groupBy("run_id", "split").agg(F.max("step").alias("step"))
    return rows.join(latest, ["run_id", "split", "step"], "left_semi")


def evaluation_rows(scored: DataFrame, texts: DataFrame, splits: list = EVALUATION_SPLITS) -> DataFrame:
    """One full prediction row per (run_id, split, example_id) of the chosen checkpoint."""
    table = prediction_table(chosen_step_rows(scored, splits), texts)
    return table.withColumnRenamed("idx", "example_id").select(*ROW_COLUMNS)


def evaluate_run_on_splits(
    spark: SparkSession, scored: DataFrame, texts: DataFrame, runs: DataFrame, datasets: DataFrame, out_dir: str
) -> DataFrame:
    """Writes prediction rows as UTF-8 CSV per run and split, a metrics JSON per run
    and split (accuracy, macro F1, per-class report, confusion matrix) and the test
    accuracy against the dataset's target. Returns the prediction rows.

    The rows are computed once and written as a table; every output reads it.
    """
    table = prediction_table(chosen_step_rows(scored), texts)
    write_parquet(table, f"{out_dir}/rows")
    rows = read_parquet(spark, f"{out_dir}/rows")
    out_rows = rows.withColumnRenamed("idx", "example_id").select(*ROW_COLUMNS)
    write_csv(out_rows, f"{out_dir}/predictions", partition_by=("run_id", "split"))
    labelled = rows.select("run_id", "step", "split", F.col("gold_label_id").alias("gold"), F.col("pred_label_id").alias("pred"))
    counts = class_counts(labelled, with_loss=False)
    write_json(metrics_summary(counts), f"{out_dir}/metrics", partition_by=("split",))
    write_parquet(target_comparison(accuracy(counts), runs, datasets), f"{out_dir}/target_comparison")
    return read_csv(spark, f"{out_dir}/predictions", ROW_SCHEMA).select(*ROW_COLUMNS)


def short_form_predictions(scored: DataFrame, raw_texts: DataFrame, out_dir: str, show_reports: bool = True) -> None:
    """Writes, per run and split, the input columns premise, hypothesis, label plus
    predicted_label (texts as delivered), writes the class report and the confusion
    matrix of every run and split as tables, and prints both pooled over runs."""
    rows = scored.filter(F.col("split").isin(EVALUATION_SPLITS))
    kind = F.when(F.col("split") == "native", F.lit("native")).otherwise(F.lit("benchmark"))
    joined = rows.withColumn("split_kind", kind).join(raw_texts, ["split_kind", "example_id"], "left")
    short = joined.select(
        "run_id", "split", "premise", "hypothesis", F.col("gold").alias("label"), F.col("pred").alias("predicted_label")
    )
    write_csv(short, f"{out_dir}/short_predictions", partition_by=("run_id", "split"))
    counts = class_counts(rows, ["run_id", "split"])
    write_parquet(per_class_metrics(counts, ["run_id", "split"]), f"{out_dir}/class_report")
    write_parquet(confusion_matrix(counts, ["run_id", "split"]), f"{out_dir}/confusion_matrix")
    if show_reports:
        # Three rows per evaluation split, however many runs there are.
        pooled = class_counts(rows, ["split"])
        per_class_metrics(pooled, ["split"]).orderBy("split", "label").show(truncate=False)
        confusion_matrix(pooled, ["split"]).groupBy("split", "gold").pivot(
            "pred", list(range(len(LABEL_NAMES)))
        ).agg(F.first("n")).orderBy("split", "gold").show(truncate=False)


def export_predictions_csv(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Writes full prediction rows as CSV, one folder per run and split (replacing
    those folders on rerun), and reads them back with their schema."""
    write_csv(rows, f"{out_dir}/predictions_csv", partition_by=("run_id", "split"), replace="dynamic")
    return read_csv(spark, f"{out_dir}/predictions_csv", ROW_SCHEMA).select(*ROW_COLUMNS)


def metrics_store_roundtrip(spark: SparkSession, scored: DataFrame, out_dir: str) -> DataFrame:
    """Saves headline metrics per run and split (largest step) as JSON partitioned by
    split, replacing the same run and split on rerun, and reads them back."""
    latest = scored.groupBy("run_id", "split").agg(F.max("step").alias("step"))
    chosen = scored.join(latest, ["run_id", "split", "step"], "left_semi")
    summary = metrics_summary(class_counts(chosen)).select("run_id", "split", "step", "n_examples", "accuracy", "macro_f1")
    write_json(summary, f"{out_dir}/metrics_store", partition_by=("split", "run_id"), replace="dynamic")
    stored = read_json(spark, f"{out_dir}/metrics_store", STORE_SCHEMA)
    return stored.select("run_id", "split", "step", "n_examples", "accuracy", "macro_f1")
