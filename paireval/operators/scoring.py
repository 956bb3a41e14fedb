"""Scored prediction rows: raw logits joined to gold labels, with the prediction.

Prediction rows written twice after a restart are copies, so they are reduced
to one per (run_id, step, split, example_id) first; that reduction is a
partial aggregation, so copies collapse on the map side before any shuffle.
Gold comes from the pairs table for validation and test rows and from canonical
native records for 'native' rows; rows without a valid gold are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES, label_name
from paireval.functions.logits import argmax, softmax
from paireval.functions.text import normalise_text

PREDICTION_KEY = ["run_id", "step", "split", "example_id"]
NATIVE = "native"


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction row per (run_id, step, split, example_id)."""
    return predictions.select(*PREDICTION_KEY, "logits").dropDuplicates(PREDICTION_KEY)


def scored_rows(predictions: DataFrame, pairs_gold: DataFrame, native_gold: DataFrame | None = None) -> DataFrame:
    """(run_id, step, split, example_id, logits, gold, pred) of every scorable prediction.

    `pairs_gold` and `native_gold` are (example_id, gold) tables holding valid
    labels only. Without `native_gold`, native rows are left out.
    """
    rows = distinct_predictions(predictions)
    benchmark = rows.filter(F.col("split") != NATIVE).join(pairs_gold, "example_id")
    scored = benchmark
    if native_gold is not None:
        native = rows.filter(F.col("split") == NATIVE).join(native_gold, "example_id")
        scored = scored.unionByName(native)
    return scored.select(*PREDICTION_KEY, "logits", "gold", argmax(F.col("logits")).alias("pred"))


def predicted_labels(predictions: DataFrame, n_classes: int = len(LABEL_NAMES)) -> DataFrame:
    """Predicted class and softmax probabilities of every distinct prediction row."""
    rows = distinct_predictions(predictions)
    return rows.select(
        *PREDICTION_KEY,
        argmax(F.col("logits")).alias("pred_label_id"),
        softmax(F.col("logits"), n_classes).alias("probs"),
    )


def prediction_table(scored: DataFrame, texts: DataFrame, names: list = LABEL_NAMES) -> DataFrame:
    """Per-example rows with canonical texts, gold and predicted ids and names,
    correctness and one probability column per class.

    `texts` is (split_kind, example_id, premise, hypothesis) where split_kind is
    'native' for native records and 'benchmark' for pairs rows. Texts are put in
    canonical form after the join, so only scored examples are canonicalised.
    """
    kind = F.when(F.col("split") == NATIVE, F.lit(NATIVE)).otherwise(F.lit("benchmark"))
    joined = scored.withColumn("split_kind", kind).join(texts, ["split_kind", "example_id"], "left")
    probs = softmax(F.col("logits"), len(names))
    return joined.select(
        "run_id",
        "step",
        "split",
        F.col("example_id").alias("idx"),
        normalise_text(F.col("premise")).alias("premise"),
        normalise_text(F.col("hypothesis")).alias("hypothesis"),
        F.col("gold").alias("gold_label_id"),
        label_name(F.col("gold"), names).alias("gold_label"),
        F.col("pred").alias("pred_label_id"),
        label_name(F.col("pred"), names).alias("pred_label"),
        (F.col("gold") == F.col("pred")).alias("correct"),
        *[F.element_at(probs, i + 1).alias(f"prob_{name}") for i, name in enumerate(names)],
    )
