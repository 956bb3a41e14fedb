"""Checks and profiles over delivered benchmark pairs.

A pair is the ordered (canonical premise, canonical hypothesis) within a
dataset; the label is not part of it and swapped texts are a different pair.
Grouping and joining by pair use a 32-byte SHA-256 key rather than the texts,
so shuffles move fixed-width keys however long the premises are. Texts are
attached again only to the few rows a report lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES, is_valid_label
from paireval.functions.text import is_empty_text, normalise_text, pair_key

SPLITS = ["train", "validation", "test"]

# Groups of pair rows are spread over this many sub-groups before their ids are
# gathered, so that one pair repeated a huge number of times is collected by many
# tasks first.
_SALT_BUCKETS = 32


def with_canonical_texts(pairs: DataFrame) -> DataFrame:
    """Adds canonical `premise_n`, `hypothesis_n` and the pair `key` (null if a text is null)."""
    out = pairs.withColumn("premise_n", normalise_text(F.col("premise"))).withColumn(
        "hypothesis_n", normalise_text(F.col("hypothesis"))
    )
    return out.withColumn("key", pair_key(F.col("premise_n"), F.col("hypothesis_n")))


def normalise_pairs(pairs: DataFrame) -> DataFrame:
    """Canonical texts of every pair, and whether either changed."""
    canon = with_canonical_texts(pairs.select("pair_id", "premise", "hypothesis"))
    changed = ~F.col("premise_n").eqNullSafe(F.col("premise")) | ~F.col("hypothesis_n").eqNullSafe(
        F.col("hypothesis")
    )
    return canon.select(
        "pair_id", F.col("premise_n").alias("premise"), F.col("hypothesis_n").alias("hypothesis"), changed.alias("changed")
    )


def find_empty_text(pairs: DataFrame) -> DataFrame:
    """Rows whose canonical premise or hypothesis is null or empty."""
    canon = with_canonical_texts(pairs.select("pair_id", "dataset_id", "split", "premise", "hypothesis"))
    p_empty = is_empty_text(F.col("premise_n"))
    h_empty = is_empty_text(F.col("hypothesis_n"))
    return canon.filter(p_empty | h_empty).select(
        "pair_id", "dataset_id", "split", p_empty.alias("premise_empty"), h_empty.alias("hypothesis_empty")
    )


def validate_label_range(pairs: DataFrame, n_classes: int = len(LABEL_NAMES)) -> DataFrame:
    """Distinct label values outside 0..n_classes-1 (null included) per dataset and split."""
    bad = pairs.select("dataset_id", "split", "label").filter(~is_valid_label(F.col("label"), n_classes))
    return bad.groupBy("dataset_id", "split", F.col("label").alias("bad_label")).agg(F.count("*").alias("n_rows"))


def label_distribution(pairs: DataFrame, n_classes: int = len(LABEL_NAMES)) -> DataFrame:
    """Rows per dataset, split and class, zero counts included.

    One pass of conditional counts per (dataset, split), then unpivoted, so the
    zeros need no join against a grid.
    """
    counts = pairs.groupBy("dataset_id", "split").agg(
        *[F.count_if(F.col("label") == c).alias(f"n{c}") for c in range(n_classes)]
    )
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"n{c}").alias("n_rows")) for c in range(n_classes)])
    return counts.select("dataset_id", "split", F.inline(cells))


def split_size_check(pairs: DataFrame, expected_sizes: DataFrame) -> DataFrame:
    """Observed rows per dataset and split against the published size."""
    observed = pairs.groupBy("dataset_id", "split").agg(F.count("*").alias("observed"))
    expected = expected_sizes.groupBy("dataset_id", "split").agg(F.max("expected_rows").alias("expected"))
    joined = observed.join(expected, ["dataset_id", "split"], "full_outer")
    return joined.select(
        "dataset_id",
        "split",
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        F.col("expected"),
        F.when(F.col("expected").isNotNull(), F.coalesce(F.col("observed"), F.lit(0)) == F.col("expected")).alias(
            "matches"
        ),
    )


def unique_pairs(pairs: DataFrame) -> DataFrame:
    """Rows, distinct pairs and repeated rows per dataset and split."""
    keyed = with_canonical_texts(pairs.select("dataset_id", "split", "premise", "hypothesis"))
    agg = keyed.groupBy("dataset_id", "split").agg(
        F.count("*").alias("rows"),
        F.count("key").alias("_counted"),
        F.count_distinct("key").alias("unique_pairs"),
    )
    return agg.select(
        "dataset_id", "split", "rows", "unique_pairs", (F.col("_counted") - F.col("unique_pairs")).alias("repeated_rows")
    )


def approx_unique_pairs(pairs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct pair count per dataset and split."""
    keyed = with_canonical_texts(pairs.select("dataset_id", "split", "premise", "hypothesis"))
    return keyed.groupBy("dataset_id", "split").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("key", rsd).alias("approx_unique_pairs")
    )


def _attach_texts(keys: DataFrame, keyed: DataFrame, on: list) -> DataFrame:
    """Adds canonical premise and hypothesis to a (small) set of pair keys."""
    texts = keyed.select(*on, "premise_n", "hypothesis_n").join(keys.select(*on), on, "left_semi")
    one = texts.groupBy(*on).agg(F.any_value("premise_n").alias("premise"), F.any_value("hypothesis_n").alias("hypothesis"))
    return keys.join(one, on)


def duplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs occurring in two or more rows of one dataset split, with their ids and labels.

    Two passes: the first counts rows per narrow pair key; the second keeps only
    rows of repeated keys (a semi join against that small key set) and gathers
    their ids, labels and texts in salted sub-groups, then per pair.
    """
    keyed = with_canonical_texts(pairs.select("pair_id", "dataset_id", "split", "premise", "hypothesis", "label"))
    keyed = keyed.filter(F.col("key").isNotNull())
    group = ["dataset_id", "split", "key"]
    counts = keyed.groupBy(*group).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") >= 2)
    rows = keyed.select(*group, "pair_id", "label", "premise_n", "hypothesis_n").join(counts.select(*group), group, "left_semi")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("pair_id"), F.lit(_SALT_BUCKETS)))
    partial = salted.groupBy(*group, "_salt").agg(
        F.count("*").alias("_n"),
        F.collect_list("pair_id").alias("_ids"),
        F.collect_set("label").alias("_labels"),
        F.any_value("premise_n").alias("_premise"),
        F.any_value("hypothesis_n").alias("_hypothesis"),
    )
    gathered = partial.groupBy(*group).agg(
        F.any_value("_premise").alias("premise"),
        F.any_value("_hypothesis").alias("hypothesis"),
        F.sum("_n").alias("n_rows"),
        F.array_sort(F.flatten(F.collect_list("_ids"))).alias("pair_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_labels")))).alias("labels"),
    )
    return gathered.select("dataset_id", "split", "premise", "hypothesis", "n_rows", "pair_ids", "labels")


def label_conflicts(pairs: DataFrame, n_classes: int = len(LABEL_NAMES)) -> DataFrame:
    """Pairs carrying two or more distinct valid labels anywhere within a dataset."""
    valid = pairs.filter(is_valid_label(F.col("label"), n_classes))
    keyed = with_canonical_texts(valid.select("dataset_id", "split", "premise", "hypothesis", "label"))
    keyed = keyed.filter(F.col("key").isNotNull())
    group = ["dataset_id", "key"]
    agg = keyed.groupBy(*group).agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.array_sort(F.collect_set("split")).alias("splits"),
        F.count("*").alias("n_rows"),
    )
    conflicts = agg.filter(F.size("labels") >= 2)
    with_texts = _attach_texts(conflicts, keyed, group)
    return with_texts.select("dataset_id", "premise", "hypothesis", "labels", "splits", "n_rows")


def stack_text_fields(pairs: DataFrame) -> DataFrame:
    """Premise and hypothesis stacked into one text column: two rows per pair."""
    cells = F.array(
        F.struct(F.lit("premise").alias("field"), F.col("premise").alias("text")),
        F.struct(F.lit("hypothesis").alias("field"), F.col("hypothesis").alias("text")),
    )
    return pairs.select("pair_id", F.inline(cells))


def canonical_pairs(pairs: DataFrame, n_classes: int = len(LABEL_NAMES)) -> tuple[DataFrame, DataFrame]:
    """Strict load: (accepted, quarantined) with canonical texts and int labels.

    A row is quarantined with reason 'label' when its label is null or out of
    range (checked first), else 'empty_text' when either canonical text is null
    or empty. Repeated pairs are kept.
    """
    canon = with_canonical_texts(pairs.select("pair_id", "dataset_id", "split", "premise", "hypothesis", "label"))
    reason = F.when(~is_valid_label(F.col("label"), n_classes), "label").when(
        is_empty_text(F.col("premise_n")) | is_empty_text(F.col("hypothesis_n")), "empty_text"
    )
    tagged = canon.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "pair_id",
        "dataset_id",
        "split",
        F.col("premise_n").alias("premise"),
        F.col("hypothesis_n").alias("hypothesis"),
        F.col("label").cast("int").alias("label"),
    )
    quarantined = tagged.filter(F.col("reason").isNotNull()).select(
        "pair_id", "dataset_id", "split", "premise", "hypothesis", "label", "reason"
    )
    return accepted, quarantined


def pairs_gold(pairs: DataFrame, n_classes: int = len(LABEL_NAMES)) -> DataFrame:
    """(example_id, gold) for every pair row with a valid label."""
    valid = pairs.select("pair_id", "label").filter(is_valid_label(F.col("label"), n_classes))
    return valid.select(F.col("pair_id").alias("example_id"), F.col("label").cast("int").alias("gold"))
