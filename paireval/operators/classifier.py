"""A pair classifier fitted for every dataset in one distributed pass.

The model is multinomial Naive Bayes over features of each (premise,
hypothesis) pair: hypothesis tokens, hypothesis tokens absent from the premise,
and buckets of token overlap, new-token count and hypothesis length. Fitting
is a grouped count of (dataset, feature, class), so all datasets train
together in one aggregation, with no per-dataset loop on the driver. Scoring
joins each row's features to those counts and sums log-likelihoods.

Candidates are smoothing strengths; each dataset keeps the one with the best
validation accuracy (the first listed on ties). Test rows are scored only
after the choice and never enter fitting or choosing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators.metrics import _correct, class_counts, macro_f1

CANDIDATE_ALPHAS = [0.1, 0.5, 1.0]

# Prefix of the overlap bucket feature; every row has exactly one.
OVERLAP_PREFIX = "overlap:"

# Punctuation (the danda and double danda included) and white space separate tokens.
_SEPARATORS = r"(?U)[\p{P}\x{0964}\x{0965}\s]+"


def tokens(text: Column) -> Column:
    """Word tokens of a canonical text (punctuation and white space separate them)."""
    spaced = F.trim(F.regexp_replace(text, _SEPARATORS, " "))
    return F.array_remove(F.split(spaced, " "), "")


def _prefixed(words: Column, prefix: str) -> Column:
    # Prefixes every token; tokens hold no spaces, so joining with ' <prefix>'
    # and splitting on spaces does it with built-in functions only.
    joined = F.concat(F.lit(prefix), F.array_join(words, " " + prefix))
    return F.array_remove(F.split(joined, " "), prefix)


def pair_features(rows: DataFrame) -> DataFrame:
    """Adds `features`: the distinct feature strings of every pair row.

    Token arrays are built in their own projections so that each text is
    tokenised once, however many features read it.
    """
    staged = rows.withColumn("_p", tokens(F.col("premise"))).withColumn("_h", tokens(F.col("hypothesis")))
    staged = staged.withColumn("_hyp", F.array_distinct("_h"))
    staged = staged.withColumn("_new", F.array_except("_hyp", "_p")).withColumn(
        "_shared", F.size(F.array_intersect("_hyp", "_p"))
    )
    overlap = F.when(F.size("_hyp") > 0, F.col("_shared") / F.size("_hyp")).otherwise(F.lit(0.0))
    buckets = F.array(
        F.concat(F.lit(OVERLAP_PREFIX), F.floor(overlap * 10).cast("string")),
        F.concat(F.lit("new:"), F.least(F.size("_new"), F.lit(10)).cast("string")),
        F.concat(F.lit("length:"), F.least(F.size("_h"), F.lit(20)).cast("string")),
    )
    features = F.concat(_prefixed(F.col("_hyp"), "h:"), _prefixed(F.col("_new"), "n:"), buckets)
    return staged.withColumn("features", features).drop("_p", "_h", "_hyp", "_new", "_shared")


def fit(train: DataFrame, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Feature counts of a Naive Bayes model for every dataset at once, in one pass:
    dataset_id, feature, c0..c<k-1> (rows of each class having the feature)."""
    # explode_outer plus a null filter, rather than explode, keeps Catalyst from
    # pushing an inferred size filter into (and repeating) the feature projections.
    exploded = train.select("dataset_id", "label", F.explode_outer("features").alias("feature"))
    exploded = exploded.filter(F.col("feature").isNotNull())
    return exploded.groupBy("dataset_id", "feature").agg(
        *[F.count_if(F.col("label") == c).alias(f"c{c}") for c in range(k)]
    )


def class_stats(feature_counts: DataFrame, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Per dataset: vocabulary size, rows n<c> and feature occurrences t<c> per class.

    Every row has exactly one overlap bucket, so the rows of a class are the sum
    of its counts over the overlap buckets.
    """
    is_bucket = F.col("feature").startswith(OVERLAP_PREFIX)
    return feature_counts.groupBy("dataset_id").agg(
        F.count("*").alias("vocabulary"),
        *[F.sum(F.when(is_bucket, F.col(f"c{c}")).otherwise(0)).alias(f"n{c}") for c in range(k)],
        *[F.sum(f"c{c}").alias(f"t{c}") for c in range(k)],
    )


def score(
    rows: DataFrame, feature_counts: DataFrame, stats: DataFrame, alphas: list, k: int = len(LABEL_NAMES)
) -> DataFrame:
    """Class scores of every row for every smoothing candidate, in one pass over the rows.

    Returns (pair_id, dataset_id, label, alpha, pred, prob, logits): one row per input
    row and candidate, pred the first class with the highest posterior, prob
    its posterior probability and logits the logarithms of all classes' probabilities. Scores are
    rounded to 10 decimals, so that equal pairs get equal ones in whatever order their features are summed. Features never seen in training are ignored. Rows
    of a dataset without training rows get equal probabilities and so the first class.
    """
    exploded = rows.select("pair_id", "dataset_id", "label", F.explode_outer("features").alias("feature"))
    matched = exploded.join(feature_counts, ["dataset_id", "feature"], "left")
    found = F.col("c0").isNotNull()
    sums = matched.groupBy("pair_id", "dataset_id", "label").agg(
        F.count_if(found).alias("m"),
        *[F.sum(F.log(F.col(f"c{c}") + a)).alias(f"s{c}_{i}") for i, a in enumerate(alphas) for c in range(k)],
    )
    base = sums.join(stats, "dataset_id", "left").fillna(0, [c for c in stats.columns if c != "dataset_id"])
    n_total = sum((F.col(f"n{c}") for c in range(1, k)), F.col("n0"))
    m = F.col("m")
    arrays = []
    for i, a in enumerate(alphas):
        scores = []
        for c in range(k):
            prior = F.log((F.col(f"n{c}") + a) / (n_total + a * k))
            likelihood = F.coalesce(F.col(f"s{c}_{i}"), F.lit(0.0)) - F.when(
                m > 0, m * F.log(F.col(f"t{c}") + a * F.col("vocabulary"))
            ).otherwise(0.0)
            scores.append(F.round(prior + likelihood, 10))
        arrays.append(F.struct(F.lit(a).alias("alpha"), F.array(*scores).alias("scores")))
    # One row per candidate before its scores are used several times keeps the generated code small.
    each = base.select("pair_id", "dataset_id", "label", F.inline_outer(F.array(*arrays)))
    each = each.withColumn("top", F.array_max("scores"))
    odds = [F.exp(F.get("scores", F.lit(c)) - F.col("top")) for c in range(k)]
    each = each.withColumn("total", sum(odds[1:], odds[0]))
    return each.select(
        "pair_id",
        "dataset_id",
        "label",
        "alpha",
        (F.array_position("scores", F.col("top")) - 1).cast("int").alias("pred"),
        (1 / F.col("total")).alias("prob"),
        F.transform("scores", lambda s: s - F.col("top") - F.log("total")).alias("logits"),
    )


def evaluate_candidates(validation_scores: DataFrame, k: int = len(LABEL_NAMES)) -> DataFrame:
    """Validation rows, accuracy and macro F1 per (dataset, candidate)."""
    scored = validation_scores.select("dataset_id", "alpha", F.col("label").alias("gold"), "pred")
    counts = class_counts(scored, ["dataset_id", "alpha"], k, with_loss=False)
    return counts.select(
        "dataset_id", "alpha", F.col("n").alias("n_validation"), (_correct(k) / F.col("n")).alias("accuracy"),
        macro_f1(k).alias("macro_f1"),
    )


def choose(candidates: DataFrame, alphas: list) -> DataFrame:
    """Per dataset, the candidate with the best validation accuracy (first listed on ties)."""
    order = F.array_position(F.array(*[F.lit(a) for a in alphas]), F.col("alpha"))
    best = candidates.groupBy("dataset_id").agg(F.max(F.struct("accuracy", (-order).alias("o"), "alpha")).alias("b"))
    return best.select("dataset_id", F.col("b.alpha").alias("alpha"))
