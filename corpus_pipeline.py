"""Cleaning of a text corpus for training, in five stages.

Harmful documents go, passages repeated across documents are cut, one document of
each group of near copies stays, documents with benchmark passages go, and the
rest is packed into training sequences.

`run(spark, data_folder)` applies the stages to the table `documents`. Each one is
written as Parquet and read back, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.llm import blocks, decontamination, line_windows, packing, set_join, toxicity
from paireval.llm.frames import prepare, stored
from paireval.llm.queries import fold, read, vocabulary_path


def _without_found(documents: DataFrame, judge: Callable[[DataFrame, list[str]], DataFrame], name: str) -> DataFrame:
    """Documents for which `judge` says no in the column `goes`.

    `judge` gets a table with `text` and the columns to keep. Documents go by
    their doc_id; those without one are judged row by row.
    """
    found = judge(documents.select("doc_id", "text"), ["doc_id"]).where("goes and doc_id is not null").select("doc_id")
    unnamed = documents.where("doc_id is null").select("text", F.struct(*documents.columns).alias("document"))
    kept = judge(unnamed, ["document"]).where("not goes").select("document.*")
    return blocks.without_ids(documents.where("doc_id is not null"), stored(found, name)).unionByName(kept)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, finds harmless."""
    prepare(spark)
    texts = documents.select("doc_id", "text")
    model = toxicity.train(texts, read(spark, folder, "labels"), fold(5) != 0)
    judge = lambda rows, keep: toxicity.score(rows, model, keep=keep).withColumn("goes", F.col("toxicity") >= 0.5)
    return _without_found(documents, judge, "harmful")


def cut_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand in an earlier document.

    Those of which nothing is left go. Those that would lose more than half lose
    whole lines only, so that the search for near copies can still compare them.
    """
    prepare(spark)
    cleaned = line_windows.remove_repeated_windows(documents, most=0.5)
    cleaned = cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares 80 % of its five-word shingles.

    Documents without a doc_id stay.
    """
    prepare(spark)
    groups = set_join.link_documents(documents)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return blocks.without_ids(documents, stored(copies, "copies"))


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in which no window of a benchmark item occurs."""
    prepare(spark)
    benchmark = read(spark, folder, "benchmark")
    find = lambda rows, keep: decontamination.find_benchmark_windows(rows, benchmark, keep=keep)
    return _without_found(documents, lambda *x: find(*x).withColumn("goes", F.size("spans") > 0), "contaminated")


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Places of the documents in training sequences of tokens."""
    prepare(spark)
    return packing.pack(packing.token_lengths_of(documents, vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the table `documents` after all stages."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
