"""Training in rounds with early stopping, for every dataset at once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators import gradient_classifier as model
from paireval.operators.metrics import _correct, class_counts, macro_f1
from paireval.operators.pairs import canonical_pairs
from paireval.plans.outputs import read_parquet, write_parquet

PATIENCE = 2
MOST_ROUNDS = 4
HISTORY_SCHEMA = "dataset_id long, eval_accuracy double, eval_macro_f1 double, eval_loss double, round int"


def _evaluate(scored: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and mean loss per dataset."""
    n = F.col("n")
    return class_counts(scored, ["dataset_id"]).select(
        "dataset_id",
        (_correct(len(LABEL_NAMES)) / n).alias("eval_accuracy"),
        macro_f1().alias("eval_macro_f1"),
        (F.col("loss_sum") / n).alias("eval_loss"),
    )


def best_rounds(history: DataFrame) -> DataFrame:
    """(dataset_id, best, last): the round with the highest accuracy, the earliest on ties, and the latest one."""
    best = F.max(F.struct("eval_accuracy", (-F.col("round")).alias("earlier")))
    return history.groupBy("dataset_id").agg((-best["earlier"]).alias("best"), F.max("round").alias("last"))


def _saved_rounds(spark: SparkSession, out_dir: str) -> int:
    """How many rounds an earlier run has finished under `out_dir`."""
    done = 0
    while True:
        try:  # a round's history is written last
            read_parquet(spark, f"{out_dir}/history/round={done + 1}")
        except AnalysisException:
            return done
        done += 1


def train_with_early_stopping(
    spark: SparkSession, pairs: DataFrame, out_dir: str, patience: int = PATIENCE, most_rounds: int = MOST_ROUNDS, resume: bool = False
) -> DataFrame:
    """Trains one classifier per dataset with canonical train and validation rows, and keeps its best round.

    A dataset stops once `patience` rounds in a row don't exceed its best validation accuracy before them. Returns and writes
    one row per dataset and round, `selected` for the kept one, whose weights and label map are saved under
    `out_dir`/model. Every round is saved; with `resume`, rounds that an earlier run finished in `out_dir` aren't
    repeated. Rows of other splits are never read.
    """
    done = _saved_rounds(spark, out_dir) if resume else 0
    parts = {}
    for split in ("train", "validation"):
        path = f"{out_dir}/examples/{split}"
        if not done:
            write_parquet(model.examples(canonical_pairs(pairs.filter(F.col("split") == split))[0]), path)
        parts[split] = read_parquet(spark, path)
    active = parts["validation"].select("dataset_id").distinct()
    weights = spark.createDataFrame([], "dataset_id long, feature int, w array<double>")
    histories = spark.createDataFrame([], HISTORY_SCHEMA)
    for number in range(1, most_rounds + 1):
        if number > done:
            train = parts["train"].join(active, "dataset_id", "left_semi")
            write_parquet(model.train_round(train, weights, model.STEP / number), f"{out_dir}/weights/round={number}")
        weights = read_parquet(spark, f"{out_dir}/weights/round={number}")
        if number > done:
            validation = parts["validation"].join(weights.select("dataset_id").distinct(), "dataset_id", "left_semi")
            write_parquet(_evaluate(model.score(validation, weights)), f"{out_dir}/history/round={number}")
        own = read_parquet(spark, f"{out_dir}/history/round={number}").withColumn("round", F.lit(number))
        histories = histories.unionByName(own)
        active = best_rounds(histories).filter(F.col("last") - F.col("best") < patience).filter(F.col("last") == number).select("dataset_id")
        if active.isEmpty():
            break
    best = best_rounds(histories).select("dataset_id", F.col("best").alias("round"))
    every = read_parquet(spark, f"{out_dir}/weights").withColumn("round", F.col("round").cast("int"))
    write_parquet(every.join(best, ["dataset_id", "round"], "left_semi"), f"{out_dir}/model/weights")
    label_map = F.create_map(*[x for i, n in enumerate(LABEL_NAMES) for x in (F.lit(i), F.lit(n))])
    write_parquet(best.withColumn("label_map", label_map), f"{out_dir}/model/chosen")
    chosen = best.withColumn("selected", F.lit(True))
    result = histories.join(chosen, ["dataset_id", "round"], "left").fillna(False, ["selected"])
    write_parquet(result, f"{out_dir}/rounds")
    return read_parquet(spark, f"{out_dir}/rounds").select(
        "dataset_id", "round", "eval_accuracy", "eval_macro_f1", "eval_loss", "selected"
    )
