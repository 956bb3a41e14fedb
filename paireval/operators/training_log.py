"""Training logs: the clean validation trajectory, checkpoint choice and early stopping.

The trainer appends to its log, and restarts re-append entries: exact repeats
and re-evaluations of the same step with a later `logged_at`. Evaluation
entries are the rows with an accuracy; for each (run_id, step) the latest
entry wins. Arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVAL_FIELDS = ["epoch", "eval_accuracy", "eval_macro_f1", "eval_loss", "weights_kept"]


def evaluations(eval_log: DataFrame) -> DataFrame:
    """One evaluation entry per (run_id, step): the one logged last."""
    entries = eval_log.filter(F.col("eval_accuracy").isNotNull())
    # The winner is the latest entry; ties between exact repeats are broken by
    # the values themselves so the choice is deterministic.
    order = F.struct("logged_at", *EVAL_FIELDS)
    winner = entries.groupBy("run_id", "step").agg(F.max_by(F.struct(*EVAL_FIELDS), order).alias("w"))
    return winner.select("run_id", "step", *[F.col(f"w.{f}").alias(f) for f in EVAL_FIELDS])


def validation_curve(eval_log: DataFrame) -> DataFrame:
    """Per-evaluation validation trajectory of every run."""
    return evaluations(eval_log)


def _best(acc_col: str = "eval_accuracy", where=None):
    # Highest accuracy, earliest step on ties.
    candidate = F.struct(F.col(acc_col).alias("acc"), (-F.col("step")).alias("neg_step"), "step", "epoch")
    return F.max(candidate if where is None else F.when(where, candidate))


def best_checkpoint(eval_log: DataFrame) -> DataFrame:
    """Best evaluation per run, overall and among checkpoints whose weights still exist."""
    ev = evaluations(eval_log)
    agg = ev.groupBy("run_id").agg(
        _best().alias("b"), _best(where=F.col("weights_kept") == F.lit(True)).alias("k")
    )
    return agg.select(
        "run_id",
        F.col("b.step").alias("best_step"),
        F.col("b.epoch").alias("best_epoch"),
        F.col("b.acc").alias("best_accuracy"),
        F.col("k.step").alias("kept_step"),
        F.col("k.acc").alias("kept_accuracy"),
    )


def train_run_summary(eval_log: DataFrame) -> DataFrame:
    """Per run: number of evaluations, best step, epoch and accuracy, last step."""
    ev = evaluations(eval_log)
    agg = ev.groupBy("run_id").agg(F.count("*").alias("n_evaluations"), _best().alias("b"), F.max("step").alias("last_step"))
    return agg.select(
        "run_id",
        "n_evaluations",
        F.col("b.step").alias("best_step"),
        F.col("b.epoch").alias("best_epoch"),
        F.col("b.acc").alias("best_accuracy"),
        "last_step",
    )


def stop_marks(ev: DataFrame, patience_col: str = "patience") -> DataFrame:
    """Adds `improves` and `stops` to evaluations ordered by step within each run.

    An evaluation improves when its accuracy beats every earlier one (the first
    always does). Each improvement opens a streak; the run stops at the first
    evaluation that is the patience-th non-improving one of its streak.
    """
    by_step = Window.partitionBy("run_id").orderBy("step")
    earlier = by_step.rowsBetween(Window.unboundedPreceding, -1)
    prior_best = F.max("eval_accuracy").over(earlier)
    marked = ev.withColumn("improves", prior_best.isNull() | (F.col("eval_accuracy") > prior_best))
    marked = marked.withColumn(
        "streak", F.sum(F.col("improves").cast("int")).over(by_step.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_streak = Window.partitionBy("run_id", "streak").orderBy("step")
    marked = marked.withColumn("non_improving", F.row_number().over(in_streak) - 1)
    return marked.withColumn("stops", F.col("non_improving") == F.col(patience_col))


def early_stop_point(eval_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Evaluation at which early stopping halts each run, and the best one up to it."""
    ev = evaluations(eval_log).join(runs.select("run_id", "patience"), "run_id", "left")
    return early_stop_from_evaluations(ev)


def early_stop_from_evaluations(ev: DataFrame) -> DataFrame:
    """Early-stop result per run from deduplicated evaluations with a patience column."""
    marked = stop_marks(ev)
    stop = F.min(F.when(F.col("stops"), F.col("step")))
    per_run = marked.groupBy("run_id").agg(F.first("patience", ignorenulls=True).alias("patience"), stop.alias("stop_step"))
    upto = marked.join(per_run.select("run_id", "stop_step"), "run_id").filter(
        F.col("stop_step").isNull() | (F.col("step") <= F.col("stop_step"))
    )
    best = upto.groupBy("run_id").agg(_best().alias("b"))
    return per_run.join(best, "run_id").select(
        "run_id",
        "patience",
        "stop_step",
        F.col("b.step").alias("best_step"),
        F.col("b.acc").alias("best_accuracy"),
    )
