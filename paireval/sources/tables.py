"""Readers for the project's Parquet tables.

Every table is read with its declared schema so that a missing or retyped column
fails at planning time rather than deep inside a job, and so that Catalyst prunes
columns at the scan: each reader takes the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "datasets": (
        "dataset_id bigint, name string, lang string, script_lo int, script_hi int, "
        "published_accuracy double, tolerance_points double, created_at timestamp"
    ),
    "expected_sizes": "dataset_id bigint, split string, expected_rows bigint",
    "pairs": (
        "pair_id bigint, dataset_id bigint, split string, premise string, "
        "hypothesis string, label bigint, genre string"
    ),
    "annotation_files": (
        "file_id bigint, dataset_id bigint, path string, file_format string, "
        "content binary, received_at timestamp"
    ),
    "runs": (
        "run_id bigint, dataset_id bigint, model_name string, seed bigint, "
        "learning_rate double, batch_size bigint, patience bigint, "
        "eval_every_steps bigint, started_at timestamp, status string"
    ),
    "eval_log": (
        "run_id bigint, step bigint, epoch double, loss double, learning_rate double, "
        "eval_accuracy double, eval_macro_f1 double, eval_loss double, "
        "weights_kept boolean, logged_at timestamp"
    ),
    "predictions": "run_id bigint, step bigint, split string, example_id bigint, logits array<double>",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Reads table `name` under folder `root`, optionally only some columns."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """The tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, *columns)

    def pairs(self, *columns: str) -> DataFrame:
        return self("pairs", *columns)

    def annotation_files(self, *columns: str) -> DataFrame:
        return self("annotation_files", *columns)

    def predictions(self, *columns: str) -> DataFrame:
        return self("predictions", *columns)

    def eval_log(self, *columns: str) -> DataFrame:
        return self("eval_log", *columns)

    def datasets(self, *columns: str) -> DataFrame:
        return self("datasets", *columns)

    def runs(self, *columns: str) -> DataFrame:
        return self("runs", *columns)

    def expected_sizes(self, *columns: str) -> DataFrame:
        return self("expected_sizes", *columns)
