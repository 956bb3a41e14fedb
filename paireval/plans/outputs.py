"""Writing and reading back job outputs.

Outputs are tables under a job's own folder. A rerun replaces a table whole
(static overwrite) unless the caller asks to replace only the partitions it
writes (dynamic overwrite), as the metrics store and the prediction export do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV options for RFC-4180 files that keep texts exactly: doubled quotes as the
# escape, no trimming of leading or trailing spaces, records across lines.
CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field is null and a quoted one ("") the empty
# string; the null marker is set to U+0000 so no real field is mistaken for null.
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "nullValue": "\u0000",
}


def _writer(df: DataFrame, partition_by: tuple, replace: str):
    # Rows of a partition come together first (Spark splits large ones), so that
    # the number of files follows the data, not tasks times partitions.
    dealt = df.hint("rebalance", *partition_by) if partition_by else df
    writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", replace)
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_parquet(df: DataFrame, path: str, partition_by: tuple = (), replace: str = "static") -> None:
    _writer(df, partition_by, replace).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: tuple = (), replace: str = "static") -> None:
    _writer(df, partition_by, replace).options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_json(df: DataFrame, path: str, partition_by: tuple = (), replace: str = "static") -> None:
    _writer(df, partition_by, replace).option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
