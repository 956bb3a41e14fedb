"""Ingest jobs: strict load of benchmark splits and tolerant load of annotation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paireval.operators.annotations import native_records
from paireval.operators.pairs import canonical_pairs
from paireval.plans.outputs import read_parquet, write_parquet
from paireval.sources.annotation import parse_files

CANONICAL_PAIRS_SCHEMA = "pair_id bigint, premise string, hypothesis string, label int, dataset_id bigint, split string"
NATIVE_SCHEMA = "record_id bigint, file_id bigint, premise string, hypothesis string, label int, dataset_id bigint"


def ingest_benchmark_splits(spark: SparkSession, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Writes canonical pairs (partitioned by dataset and split) and quarantined rows
    with their reason under `out_dir`; a rerun replaces both. Returns the canonical
    table as written."""
    accepted, quarantined = canonical_pairs(pairs)
    write_parquet(accepted, f"{out_dir}/canonical_pairs", partition_by=("dataset_id", "split"))
    write_parquet(quarantined, f"{out_dir}/quarantine")
    written = read_parquet(spark, f"{out_dir}/canonical_pairs", CANONICAL_PAIRS_SCHEMA)
    return written.select("pair_id", "dataset_id", "split", "premise", "hypothesis", "label")


def ingest_annotation_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Writes canonical native records, rejected files (with reason) and quarantined
    records under `out_dir`; a rerun replaces them. Returns the native table as written."""
    accepted, rejected, quarantined = native_records(parse_files(files))
    write_parquet(accepted, f"{out_dir}/native", partition_by=("dataset_id",))
    write_parquet(rejected, f"{out_dir}/rejected_files")
    write_parquet(quarantined, f"{out_dir}/quarantine")
    written = read_parquet(spark, f"{out_dir}/native", NATIVE_SCHEMA)
    return written.select("record_id", "file_id", "dataset_id", "premise", "hypothesis", "label")
