"""Profiles of datasets that arrive in deliveries, from one stored summary per delivery.

A summary holds counts and mergeable sketches: a theta sketch of the distinct pairs, whose unions and
intersections estimate distinct and shared pairs, and a quantile sketch of the script ratios. Its size doesn't depend on
the delivery's, and no profile reads pairs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.text import script_ratio
from paireval.operators.pairs import with_canonical_texts

DISTINCT_BITS = 15  # 2**15 kept hashes: a standard error of 0.55 %
QUANTILE_SIZE = 800  # a rank error of about 0.4 %


def summarise(pairs: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row per `delivery`, dataset and split of `pairs`, which has a column `delivery`."""
    texts = with_canonical_texts(pairs.select("delivery", "dataset_id", "split", "premise", "hypothesis"))
    ranged = texts.join(datasets.select("dataset_id", "script_lo", "script_hi"), "dataset_id")
    ratio = lambda text: F.coalesce(script_ratio(F.col(text), F.col("script_lo"), F.col("script_hi")), F.lit(0.0))
    # One row per text; the key stands on the premise's.
    cells = F.array(F.struct("key", ratio("premise_n").alias("ratio")), F.struct(F.lit(None).cast("binary").alias("key"), ratio("hypothesis_n").alias("ratio")))
    return (
        ranged.select("delivery", "dataset_id", "split", F.inline_outer(cells))
        .groupBy("delivery", "dataset_id", "split")
        .agg(
            (F.count("*") / 2).cast("long").alias("rows"),
            F.theta_sketch_agg("key", F.lit(DISTINCT_BITS)).alias("pairs"),
            F.kll_sketch_agg_double("ratio", F.lit(QUANTILE_SIZE)).alias("ratios"),
        )
    )


def profile(summaries: DataFrame) -> DataFrame:
    """Deliveries, rows, distinct pairs, pairs shared with train and median script ratio per dataset and split."""
    merged = summaries.groupBy("dataset_id", "split").agg(
        F.count("*").cast("int").alias("deliveries"),
        F.sum("rows").alias("rows"),
        F.theta_union_agg("pairs", F.lit(DISTINCT_BITS)).alias("pairs"),
        F.kll_merge_agg_double("ratios", F.lit(QUANTILE_SIZE)).alias("ratios"),
    )
    train = merged.filter(F.col("split") == "train").select("dataset_id", F.col("pairs").alias("trained"))
    shared = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("pairs", "trained")), F.lit(0))
    return merged.join(train, "dataset_id", "left").select(
        "dataset_id",
        "split",
        "deliveries",
        "rows",
        F.theta_sketch_estimate("pairs").alias("unique_pairs"),
        F.when(F.col("split") != "train", shared).alias("train_overlap"),
        F.kll_sketch_get_quantile_double("ratios", F.lit(0.5)).alias("median_ratio"),
    )
