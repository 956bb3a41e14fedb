"""Checkpoint quality recomputed from stored predictions rather than trusted from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators.metrics import _correct, class_counts, macro_f1
from paireval.operators.training_log import evaluations

VALIDATION = "validation"


def checkpoint_metrics(scored: DataFrame, split: str = VALIDATION, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Per (run_id, step) of `split`: n_examples, accuracy (fraction), macro F1 and mean loss."""
    counts = class_counts(scored.filter(F.col("split") == split), ["run_id", "step"], k)
    return counts.select(
        "run_id",
        "step",
        F.col("n").alias("n_examples"),
        (_correct(k) / F.col("n")).alias("accuracy"),
        macro_f1(k).alias("macro_f1"),
        (F.col("loss_sum") / F.col("n")).alias("loss"),
    )


def select_checkpoint_from_predictions(metrics: DataFrame) -> DataFrame:
    """Per run, the step with the highest recomputed accuracy (earliest on ties)."""
    best = F.max(F.struct(F.col("accuracy").alias("acc"), (-F.col("step")).alias("neg_step"), "step"))
    agg = metrics.groupBy("run_id").agg(best.alias("b"), F.count_distinct("step").alias("n_steps"))
    return agg.select("run_id", F.col("b.step").alias("best_step"), F.col("b.acc").alias("best_accuracy"), "n_steps")


def log_vs_recomputed_accuracy(eval_log: DataFrame, metrics: DataFrame) -> DataFrame:
    """Logged against recomputed validation accuracy per (run_id, step), either side may be missing."""
    logged = evaluations(eval_log).select("run_id", "step", F.col("eval_accuracy").alias("logged"))
    recomputed = metrics.select("run_id", "step", F.col("accuracy").alias("recomputed"))
    joined = logged.join(recomputed, ["run_id", "step"], "full_outer")
    return joined.select("run_id", "step", "logged", "recomputed", (F.col("recomputed") - F.col("logged")).alias("difference"))
