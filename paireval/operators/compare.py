"""Comparisons across splits, targets and runs: target check, domain gap,
leaderboard, short-form scoring and the per-run scorecard.

All inputs here are already reduced to one row per (run, step, split) or per
run, so the joins are between small tables; adaptive execution broadcasts
them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paireval.operators.pairs import split_size_check
from paireval.operators.training_log import evaluations

TEST = "test"
NATIVE = "native"


def latest_step_accuracy(acc: DataFrame) -> DataFrame:
    """Per (run_id, split): accuracy and n_examples at the run's largest step for that split."""
    latest = acc.groupBy("run_id", "split").agg(F.max(F.struct("step", "accuracy", "n_examples")).alias("a"))
    return latest.select("run_id", "split", "a.step", "a.accuracy", "a.n_examples")


def within_tolerance(difference, tolerance):
    """abs(difference) <= tolerance, comparing the difference rounded to 9 decimals."""
    return F.abs(F.round(difference, 9)) <= tolerance


def target_comparison(acc: DataFrame, runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Test accuracy of each (run, step) against its dataset's published target."""
    test = acc.filter(F.col("split") == TEST).select("run_id", "step", "accuracy")
    targets = datasets.filter(F.col("published_accuracy").isNotNull()).select(
        "dataset_id", F.col("published_accuracy").alias("target"), F.col("tolerance_points").alias("tolerance")
    )
    joined = test.join(runs.select("run_id", "dataset_id"), "run_id").join(targets, "dataset_id")
    difference = F.col("accuracy") - F.col("target")
    return joined.select(
        "run_id",
        "step",
        "dataset_id",
        "accuracy",
        "target",
        "tolerance",
        difference.alias("difference"),
        within_tolerance(difference, F.col("tolerance")).alias("within_tolerance"),
    )


def domain_gap(acc: DataFrame) -> DataFrame:
    """Per run with test rows: test and native accuracy (largest step each) and their gap."""
    latest = latest_step_accuracy(acc)
    test = latest.filter(F.col("split") == TEST).select("run_id", F.col("accuracy").alias("test_accuracy"))
    native = latest.filter(F.col("split") == NATIVE).select("run_id", F.col("accuracy").alias("native_accuracy"))
    joined = test.join(native, "run_id", "left")
    return joined.select(
        "run_id", "test_accuracy", "native_accuracy", (F.col("test_accuracy") - F.col("native_accuracy")).alias("gap")
    )


def run_leaderboard(gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of each dataset ranked by test accuracy (ties by run_id), with native accuracy and gap."""
    joined = gaps.join(runs.select("run_id", "dataset_id", "model_name"), "run_id")
    order = Window.partitionBy("dataset_id").orderBy(F.col("test_accuracy").desc(), F.col("run_id"))
    return joined.select(
        "dataset_id",
        "run_id",
        "model_name",
        F.row_number().over(order).cast("int").alias("rank"),
        "test_accuracy",
        "native_accuracy",
        "gap",
    )


def rows_of_one_checkpoint(scored: DataFrame, predictions: DataFrame) -> DataFrame:
    """Test and native rows of one step per run: the largest with test predictions, or with native ones if it has none."""
    step_with = lambda split: F.max(F.when(F.col("split") == split, F.col("step")))
    steps = predictions.groupBy("run_id").agg(F.coalesce(step_with(TEST), step_with(NATIVE)).alias("step"))
    return scored.filter(F.col("split").isin(TEST, NATIVE)).join(steps, ["run_id", "step"], "left_semi")


def test_and_native(scored: DataFrame) -> DataFrame:
    """Per run: scored test and native rows and their accuracies, with the gap."""
    rows = scored.filter(F.col("split").isin(TEST, NATIVE))
    correct = F.col("gold") == F.col("pred")
    agg = rows.groupBy("run_id").agg(
        F.count_if(F.col("split") == TEST).alias("n_test"),
        F.count_if((F.col("split") == TEST) & correct).alias("_c_test"),
        F.count_if(F.col("split") == NATIVE).alias("n_native"),
        F.count_if((F.col("split") == NATIVE) & correct).alias("_c_native"),
    )
    test_acc = F.when(F.col("n_test") > 0, 100.0 * F.col("_c_test") / F.col("n_test"))
    native_acc = F.when(F.col("n_native") > 0, 100.0 * F.col("_c_native") / F.col("n_native"))
    return agg.select(
        "run_id",
        "n_test",
        test_acc.alias("test_accuracy"),
        "n_native",
        native_acc.alias("native_accuracy"),
        (test_acc - native_acc).alias("gap"),
    )


def scorecard(
    runs: DataFrame, datasets: DataFrame, pairs: DataFrame, expected_sizes: DataFrame, short_form: DataFrame, eval_log: DataFrame
) -> DataFrame:
    """One row per run: split sizes, target, accuracies, tolerance flag, gap and best validation.

    The size of a split without rows is its expected one, if there is any.
    """
    found = split_size_check(pairs, expected_sizes).withColumn("rows", F.when(F.col("observed") > 0, F.col("observed")).otherwise(F.col("expected")))
    sizes = found.groupBy("dataset_id").agg(
        *[F.max(F.when(F.col("split") == s, F.col("rows"))).alias(f"{s}_rows") for s in ("train", "validation", "test")]
    )
    best = F.max(F.struct(F.col("eval_accuracy").alias("acc"), (-F.col("step")).alias("neg_step"), "epoch"))
    validation = evaluations(eval_log).groupBy("run_id").agg(best.alias("b")).select(
        "run_id", (F.col("b.acc") * 100.0).alias("best_validation_accuracy"), F.col("b.epoch").alias("selected_epoch")
    )
    targets = datasets.select(
        "dataset_id", F.col("published_accuracy").alias("target"), F.col("tolerance_points").alias("tolerance")
    )
    card = (
        runs.select("run_id", "dataset_id")
        .join(sizes, "dataset_id", "left")
        .join(targets, "dataset_id", "left")
        .join(short_form.select("run_id", "test_accuracy", "native_accuracy"), "run_id", "left")
        .join(validation, "run_id", "left")
    )
    difference = F.col("test_accuracy") - F.col("target")
    return card.select(
        "run_id",
        "dataset_id",
        "train_rows",
        "validation_rows",
        "test_rows",
        "target",
        "tolerance",
        "test_accuracy",
        "native_accuracy",
        difference.alias("difference"),
        within_tolerance(difference, F.col("tolerance")).alias("within_tolerance"),
        (F.col("test_accuracy") - F.col("native_accuracy")).alias("gap"),
        "best_validation_accuracy",
        "selected_epoch",
    )


class MissingMetricsError(RuntimeError):
    """Raised when a run in the scorecard has no benchmark test metrics."""


def enforce_benchmark_metrics(card: DataFrame) -> None:
    """Raises MissingMetricsError naming every run without a test accuracy."""
    missing = [r.run_id for r in card.filter(F.col("test_accuracy").isNull()).select("run_id").collect()]
    if missing:
        raise MissingMetricsError(f"benchmark test metrics missing for runs {sorted(missing)}")


def run_to_run_variation(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Spread of test accuracy among runs with the same dataset, model, learning rate and batch size.

    `scores` has run_id and test_accuracy; runs without one are left out. same_seed_spread is the
    largest difference between two runs that also share their seed, null when no two do.
    """
    setting = ["dataset_id", "model_name", "learning_rate", "batch_size"]
    accuracy = F.col("test_accuracy")
    scored = runs.join(scores.filter(accuracy.isNotNull()).select("run_id", "test_accuracy"), "run_id")
    per_seed = scored.groupBy(*setting, "seed").agg(
        F.count("*").alias("n"),
        F.sum(accuracy).alias("total"),
        F.max(accuracy).alias("highest"),
        F.min(F.struct(accuracy, F.col("run_id"))).alias("lowest"),
    )
    lowest = F.min("lowest")
    return per_seed.groupBy(*setting).agg(
        F.sum("n").alias("n_runs"),
        F.count("*").alias("n_seeds"),
        (F.sum("total") / F.sum("n")).alias("mean_accuracy"),
        lowest["test_accuracy"].alias("lowest_accuracy"),
        F.max("highest").alias("highest_accuracy"),
        lowest["run_id"].alias("lowest_run_id"),
        F.max(F.when(F.col("n") > 1, F.col("highest") - F.col("lowest")["test_accuracy"])).alias("same_seed_spread"),
    )
