"""Repeatable per-group samples and heads of splits.

Both are per-group top-n selections. They run in two stages: first within
(group, bucket) sub-groups spread by a hash of the row id, then within each
group over the at most n x buckets survivors. A group as large as a third of
the table is therefore never sorted by one task, and with Spark's window group
limit each map task already cuts every sub-group to n rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 64


def top_n_per_group(rows: DataFrame, group: list, order: list, n: int, id_col: str, rank_col: str = "rank") -> DataFrame:
    """The first n rows of every group by `order` (a total order), ranked from 1."""
    bucket = F.pmod(F.xxhash64(id_col), F.lit(_BUCKETS))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(within))
        .filter(F.col("_r") <= n)
        .drop("_bucket", "_r")
    )
    overall = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(overall)).filter(F.col(rank_col) <= n)


def sample_order(seed: int, id_col: str = "pair_id") -> Column:
    """Lower-case hex MD5 of '<seed>:<id>' (decimal numbers): the sample's order key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def seeded_sample(pairs: DataFrame, n: int = 3000, seed: int = 42, group: tuple = ("dataset_id", "split")) -> DataFrame:
    """Exactly min(n, rows) rows per group, chosen by seed alone, with their rank.

    Rows are ordered by MD5 of '<seed>:<pair_id>' and then by pair_id, so the
    choice does not depend on partitioning or row order.
    """
    rows = pairs.select(*group, "pair_id").withColumn("_h", sample_order(seed))
    picked = top_n_per_group(rows, list(group), [F.col("_h"), F.col("pair_id")], n, "pair_id")
    return picked.select(*group, "pair_id", F.col("rank").cast("int").alias("rank"))


def head_subset(pairs: DataFrame, n: int | None = 20000, split: str = "train") -> DataFrame:
    """Per dataset, the `split` rows with the n smallest pair_id values; n null or 0 keeps all."""
    rows = pairs.filter(F.col("split") == split).select("pair_id", "dataset_id", "premise", "hypothesis", "label")
    if not n:
        return rows
    ids = rows.select("dataset_id", "pair_id")
    kept = top_n_per_group(ids, ["dataset_id"], [F.col("pair_id")], n, "pair_id").select("pair_id")
    return rows.join(kept, "pair_id", "left_semi")
