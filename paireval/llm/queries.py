"""Jobs over a folder of tables, each a function of (spark, data_folder).

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
toxic), `benchmark` (item_id, text), `embeddings` (vec_id, embedding) and
`pages` (page_id, url, html) as Parquet. Models learn from a fixed share of the
documents, chosen by a checksum of doc_id; `held_out` marks the others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.llm import archives, class_ngrams, decontamination, filter_audit, graph_search, language, line_windows
from paireval.llm import packing, set_join, token_lengths, toxicity, vector_codes
from paireval.llm.frames import prepare
from paireval.session import shared_dir

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with the session's settings prepared for texts."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary_path(tokenizers: str | None = None) -> str:
    """The vocabulary file in the folder `tokenizers`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_length_table(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents per encoded length, with what each context limit would keep and cut.

    `tokenizers` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    documents = read(spark, folder, "documents").select("text")
    lengths = token_lengths.encoded_lengths(documents, vocabulary_path(tokenizers))
    return token_lengths.length_histogram(lengths.select("n_tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return graph_search.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Places of all documents in training sequences of tokens without two texts of one source or two near copies.

    `tokenizers` is the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    """
    documents = read(spark, folder, "documents")
    return packing.pack(packing.linked_token_lengths(documents, vocabulary_path(tokenizers)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that occur earlier in the corpus, found by windows of three lines."""
    return line_windows.remove_repeated_windows(read(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is harmful, learnt from labels outside the held-out fifth."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, read(spark, folder, "labels"), fold(5) != 0)
    return toxicity.score(documents, model, keep=["doc_id"]).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from documents outside the held-out quarter."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(documents, fold(4) != 2)
    return language.label(documents.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_share").alias("score")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark windows, and the items they come from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_windows(documents, read(spark, folder, "benchmark"), keep=["doc_id"])
    return decontamination.summary(found)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a class-based model of all but the held-out fifth."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model, counts = class_ngrams.train(documents, fold(5) != 1)
    scores = class_ngrams.score(documents, model, counts)
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Writes all pages to deduplicated WARC files and describes the records read back from them.

    `archive` is the folder for the files, by default a new one in the shared folder.
    """
    archive = archive or shared_dir(spark, "llm", f"archives-{uuid.uuid4().hex}")
    archives.write_archives(read(spark, folder, "pages"), archive)
    return archives.read_archives(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return set_join.link_documents(read(spark, folder, "documents"), words_each=3, percent=90)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order they could run in."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return filter_audit.interactions(filter_audit.count_failures(documents, labels))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as 16-byte codes, with what each code and each label loses."""
    return vector_codes.compress(read(spark, folder, "embeddings"))
