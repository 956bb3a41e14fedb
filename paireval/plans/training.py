"""The training job: fit on train, choose on validation, save, then predict test."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators import classifier
from paireval.operators.metrics import class_counts, confusion_matrix, per_class_metrics
from paireval.operators.pairs import canonical_pairs
from paireval.plans.outputs import read_parquet, write_parquet

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = "dataset_id bigint, pair_id bigint, pred_label int, prob double"


def _split_rows(pairs: DataFrame, split: str) -> DataFrame:
    # The split is chosen before canonicalising, so each pass reads and
    # canonicalises only its own rows.
    chosen = pairs.filter(F.col("split") == split).select("pair_id", "dataset_id", "split", "premise", "hypothesis", "label")
    accepted, _ = canonical_pairs(chosen)
    return classifier.pair_features(accepted)


def fit_and_save(spark: SparkSession, pairs: DataFrame, out_dir: str, alphas: list = classifier.CANDIDATE_ALPHAS) -> None:
    """Fits every dataset's classifier on its canonical train rows (pairs rows with a
    valid label and non-empty canonical texts), logs validation accuracy and macro F1
    per candidate and saves the chosen model with its label map under `out_dir`/model.
    A dataset without validation rows keeps the first candidate."""
    write_parquet(classifier.fit(_split_rows(pairs, "train")), f"{out_dir}/model/feature_counts")
    feature_counts = read_parquet(spark, f"{out_dir}/model/feature_counts")
    write_parquet(classifier.class_stats(feature_counts), f"{out_dir}/model/class_stats")
    stats = read_parquet(spark, f"{out_dir}/model/class_stats")

    validation = classifier.score(_split_rows(pairs, "validation"), feature_counts, stats, alphas)
    write_parquet(classifier.evaluate_candidates(validation), f"{out_dir}/candidates")
    candidates = read_parquet(spark, f"{out_dir}/candidates")
    # The per-dataset table above is the candidate log; the driver only logs
    # one line per candidate, averaged over datasets.
    summary = candidates.groupBy("alpha").agg(
        F.count("*").alias("datasets"), F.avg("accuracy").alias("accuracy"), F.avg("macro_f1").alias("macro_f1")
    )
    for r in summary.orderBy("alpha").collect():
        log.info(
            "alpha %s: mean validation accuracy %.4f, mean macro F1 %.4f over %d datasets",
            r.alpha, r.accuracy, r.macro_f1, r.datasets,
        )
    chosen = stats.select("dataset_id").join(classifier.choose(candidates, alphas), "dataset_id", "left")
    label_map = F.create_map(*[x for i, n in enumerate(LABEL_NAMES) for x in (F.lit(i), F.lit(n))])
    write_parquet(chosen.fillna(alphas[0], ["alpha"]).withColumn("label_map", label_map), f"{out_dir}/model/chosen")


def predict_saved(
    spark: SparkSession, rows: DataFrame, model_dir: str, alphas: list = classifier.CANDIDATE_ALPHAS
) -> DataFrame:
    """Predictions of a saved model, loaded and left unchanged, for rows with `features`:
    pair_id, dataset_id, label, pred, prob and logits."""
    feature_counts, stats, chosen = (
        read_parquet(spark, f"{model_dir}/{name}") for name in ("feature_counts", "class_stats", "chosen")
    )
    scored = classifier.score(rows, feature_counts, stats, alphas)
    with_choice = scored.join(chosen.select("dataset_id", F.col("alpha").alias("chosen")), "dataset_id", "left")
    return with_choice.filter(F.col("alpha") == F.coalesce("chosen", F.lit(alphas[0]))).drop("alpha", "chosen")


def train_pair_classifier(
    spark: SparkSession, pairs: DataFrame, out_dir: str, alphas: list = classifier.CANDIDATE_ALPHAS
) -> DataFrame:
    """Fits and saves every dataset's classifier and returns the saved model's
    predictions for all canonical test rows."""
    fit_and_save(spark, pairs, out_dir, alphas)
    predictions = predict_saved(spark, _split_rows(pairs, "test"), f"{out_dir}/model", alphas).select(
        "dataset_id", "pair_id", F.col("pred").cast("int").alias("pred_label"), "prob"
    )
    write_parquet(predictions, f"{out_dir}/test_predictions")
    return read_parquet(spark, f"{out_dir}/test_predictions", PREDICTION_SCHEMA).select(
        "dataset_id", "pair_id", "pred_label", "prob"
    )


def saved_classifier_logits(spark: SparkSession, pairs: DataFrame, native: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Class scores of a saved model for all canonical validation and test rows and native records.

    Also writes them as a table like `predictions`, with the dataset as the run and 0 as the step, so
    that every metric can be computed from them. Labels play no part.
    """
    records = native.select(F.col("record_id").alias("pair_id"), "dataset_id", "premise", "hypothesis", "label")
    sets = {"validation": _split_rows(pairs, "validation"), "test": _split_rows(pairs, "test"), "native": classifier.pair_features(records)}
    parts = [predict_saved(spark, rows, model_dir).withColumn("split", F.lit(name)) for name, rows in sets.items()]
    trained = read_parquet(spark, f"{model_dir}/chosen").select("dataset_id")
    scored = reduce(DataFrame.unionByName, parts).join(trained, "dataset_id", "left_semi")
    write_parquet(
        scored.select(F.col("dataset_id").alias("run_id"), F.lit(0).cast("long").alias("step"), "split", F.col("pair_id").alias("example_id"), "logits"),
        f"{out_dir}/predictions",
    )
    written = read_parquet(spark, f"{out_dir}/predictions")
    return written.select(F.col("run_id").alias("dataset_id"), "split", "example_id", "logits")


def score_saved_classifier(spark: SparkSession, pairs: DataFrame, native: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Accuracy of a saved model on each dataset's canonical test rows and native records, and the gap in points.

    Writes the predictions of both sets with their texts, and the class report and confusion
    matrix per dataset and set. One row per dataset that the model was trained for.
    """
    records = classifier.pair_features(native.select(F.col("record_id").alias("pair_id"), "dataset_id", "premise", "hypothesis", "label"))
    parts = []
    for name, rows in (("test", _split_rows(pairs, "test")), ("native", records)):
        texts = rows.select("pair_id", "premise", "hypothesis")
        parts.append(predict_saved(spark, rows, model_dir).join(texts, "pair_id").withColumn("split", F.lit(name)))
    trained = read_parquet(spark, f"{model_dir}/chosen").select("dataset_id")
    both = parts[0].unionByName(parts[1]).join(trained, "dataset_id", "left_semi").select(
        "dataset_id", "split", "pair_id", "premise", "hypothesis", F.col("label").cast("int").alias("label"),
        F.col("pred").cast("int").alias("predicted_label"),
    )
    write_parquet(both, f"{out_dir}/predictions", partition_by=("split",))
    saved = read_parquet(spark, f"{out_dir}/predictions")
    keys = ["dataset_id", "split"]
    counts = class_counts(saved.withColumnsRenamed({"label": "gold", "predicted_label": "pred"}), keys, with_loss=False)
    write_parquet(per_class_metrics(counts, keys), f"{out_dir}/class_report")
    write_parquet(confusion_matrix(counts, keys), f"{out_dir}/confusion_matrix")
    right = (F.col("label") == F.col("predicted_label")).cast("int")
    of = lambda name: F.col("split") == name
    return (
        saved.groupBy("dataset_id")
        .agg(
            F.count_if(of("test")).alias("n_test"),
            (F.avg(F.when(of("test"), right)) * 100).alias("test_accuracy"),
            F.count_if(of("native")).alias("n_native"),
            (F.avg(F.when(of("native"), right)) * 100).alias("native_accuracy"),
        )
        .withColumn("gap", F.col("test_accuracy") - F.col("native_accuracy"))
    )
