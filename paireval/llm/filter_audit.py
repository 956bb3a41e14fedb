"""How quality filters interact: what each one removes in every order they could run in.

Spark counts documents by the combination of filters they fail. Those few counts,
shaped as a 2 x 2 x 2 x 2 x 2 tensor per part of the corpus, answer every order without
touching a document again: contracting an axis with (1, 0), (0, 1) or (1, 1) selects
the documents that pass a filter, fail it, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_WORD_GAP = r"[\x09-\x0D\x20]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails on its own: A short, B repetitive, C in capitals, D with markup signs."""
    words = F.array_remove(F.split(text, _WORD_GAP), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters: (part, failed, documents, good, toxic).

    `part` is the language, empty where it is null; `failed` has one bit per filter, the highest for A. Filter E fails
    for a text that a document with a smaller doc_id also has. Rows that repeat the smallest doc_id of
    their text pass; one without a doc_id fails if its text has a document with one. `labels` (doc_id, quality,
    toxic) with several rows for an id count as good or toxic if one of them is. Texts stay where they are: only their
    digests and flags are shuffled, by digest with partial minima and then by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    fails = text_failures(F.col("_text"))
    bits = sum((F.when(fails[f], 2 ** (4 - i)).otherwise(0) for i, f in enumerate("ABCD")), F.lit(0))
    facts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("_text")).select(
        "doc_id", "part", bits.alias("bits"), F.sha2("_text", 256).alias("digest")
    )
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    known = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return (
        facts.join(first, is_first, "left")
        .join(known, F.col("doc_id") == F.col("label_id"), "left")
        .groupBy("part", (F.col("bits") + F.col("first_digest").isNull().cast("int")).alias("failed"))
        .agg(F.count("*").alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )


def every_order(counts: np.ndarray) -> dict[str, np.ndarray | list[str]]:
    """What each step of every order of the filters does, from counts of shape (3, 2, 2, 2, 2, 2).

    The first axis holds all, good and toxic documents, each further one passing or failing a filter.
    Columns as in `interactions`, one entry per order and step.
    """
    orders = np.array(list(permutations(range(5))))
    everyone, passing, failing = [1, 1], [1, 0], [0, 1]
    places = np.argsort(orders, axis=1)[:, None, :]  # at which step each filter runs
    step = np.arange(5)[None, :, None]

    def contract(before, own, after) -> np.ndarray:
        chosen = np.where((places < step)[..., None], before, np.where((places == step)[..., None], own, after))
        axes = chosen.reshape(-1, 5, 2).astype(np.int64).transpose(1, 0, 2)
        return np.einsum("mabcde,ra,rb,rc,rd,re->mr", counts, *axes)

    removed = contract(passing, failing, everyone)
    own = orders.ravel()
    return {
        "filter_order": ["".join(FILTERS[f] for f in order) for order in orders for _ in order],
        "step": np.tile(np.arange(1, 6), len(orders)),
        "kept": contract(passing, passing, everyone)[0],
        "removed": removed[0],
        "redundant": contract(everyone, failing, everyone)[0] - removed[0],
        "unique_fails": contract(passing, failing, passing)[0],
        "good_lost": removed[1],
        "toxic_lost": removed[2],
        "shapley": np.array([removed[0][own == f].sum() for f in range(5)])[own],
    }


def interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, from the counts of `count_failures`.

    kept: documents left after the step; removed: those it takes; redundant: those it would also
    take but an earlier step did; unique_fails: those that fail no other filter; good_lost and toxic_lost: good and
    toxic documents among the removed; shapley: what the step's filter removes, summed over all orders.
    """
    longs = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in longs)

    def run(table: pa.Table) -> pa.Table:
        tensor = np.zeros((3, 32), np.int64)
        tensor[:, table.column("failed").to_numpy()] = [table.column(c).to_numpy() for c in ("documents", "good", "toxic")]
        found = every_order(tensor.reshape(3, 2, 2, 2, 2, 2))
        part = pa.array([table.column("part")[0].as_py()] * len(found["step"]), pa.string())
        found["step"] = found["step"].astype(np.int32)
        return pa.table({"part": part, **found})

    return counts.groupBy("part").applyInArrow(run, schema)
