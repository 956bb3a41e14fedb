"""The integrity audit job: report table, file manifest and the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paireval.operators.integrity import REPORT_COLUMNS, audit_keys, enforce_audit, file_fingerprints, integrity_report
from paireval.plans.outputs import read_parquet, write_parquet

REPORT_SCHEMA = (
    "dataset_id bigint, check string, split_a string, split_b string, observed bigint, expected bigint, passed boolean"
)
MANIFEST_SCHEMA = "file_id bigint, path string, size_bytes bigint, sha256 string"


def write_manifest(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Writes the SHA-256 manifest of every annotation file next to the audit report."""
    write_parquet(file_fingerprints(files), f"{out_dir}/manifest")
    return read_parquet(spark, f"{out_dir}/manifest", MANIFEST_SCHEMA)


def run_integrity_audit(
    spark: SparkSession,
    datasets: DataFrame,
    expected_sizes: DataFrame,
    pairs: DataFrame,
    files: DataFrame,
    out_dir: str,
    enforce: bool = True,
) -> DataFrame:
    """Writes the report and the manifest under `out_dir`, then, with `enforce`,
    raises AuditFailure when any dataset's verdict is false. Returns the report.

    The pairs are canonicalised once into a narrow keyed table written under
    `out_dir`; every check reads that table.
    """
    write_parquet(audit_keys(pairs, datasets), f"{out_dir}/pair_keys")
    keys = read_parquet(spark, f"{out_dir}/pair_keys")
    write_parquet(integrity_report(datasets, expected_sizes, keys), f"{out_dir}/report")
    write_manifest(spark, files, out_dir)
    report = read_parquet(spark, f"{out_dir}/report", REPORT_SCHEMA).select(*REPORT_COLUMNS)
    if enforce:
        enforce_audit(report)
    return report
