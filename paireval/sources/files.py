"""Reading and writing pair splits stored as files, and fingerprinting files.

A split file holds premise, hypothesis and label columns in Parquet, CSV, TSV,
JSON Lines or a whole JSON document, which is an array of records or an object
{column: {row: value}}. The reader is chosen by the
lower-cased extension; CSV and TSV use RFC-4180 quoting so texts with
separators, doubled quotes and line breaks survive. Labels are read as text
from delimited files and canonicalised like any other raw label.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.functions.labels import canonical_label, is_valid_label, mapped_label
from paireval.functions.text import normalise_text

REQUIRED = ["premise", "hypothesis", "label"]
LISTED_LABELS = 100  # bad labels that an error message names
_CSV = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true", "nullValue": "\u0000"}


class MissingColumnsError(ValueError):
    """Raised when a split lacks required columns."""


def _format_of(path: str) -> str:
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    formats = {".parquet": "parquet", ".csv": "csv", ".tsv": "tsv", ".jsonl": "jsonl", ".json": "json"}
    if ext not in formats:
        raise ValueError(f"unsupported split file extension {ext!r} in {path}")
    return formats[ext]


def read_split(spark: SparkSession, path: str, file_format: str | None = None) -> DataFrame:
    """Reads one split file (or folder of parts) by its extension or `file_format`."""
    fmt = file_format or _format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt in ("csv", "tsv"):
        return spark.read.options(**_CSV, sep="," if fmt == "csv" else "\t").csv(path)
    if fmt == "jsonl":
        return spark.read.option("primitivesAsString", "true").json(path)
    start = spark.read.text(path).filter("trim(value) != ''").first()
    if start and start.value.lstrip().startswith("{"):
        return _read_json_columns(spark, path)
    return spark.read.option("multiLine", "true").option("primitivesAsString", "true").json(path)


def _read_json_columns(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON documents of the form {column: {row: value}}, all values as text."""
    files = spark.read.text(path, wholetext=True)
    kept = [F.col(c) for c in files.columns if c != "value"]
    document = F.from_json("value", "map<string,map<string,string>>", {"mode": "FAILFAST"})
    columns = files.select(*kept, F.col("_metadata.file_path").alias("_file"), F.explode(document).alias("_column", "_cells"))
    cells = columns.select(*kept, "_file", "_column", F.explode("_cells").alias("_row", "_cell"))
    names = [r[0] for r in columns.select("_column").distinct().orderBy("_column").collect()]
    values = [F.max(F.when(F.col("_column") == name, F.col("_cell"))).alias(name) for name in names]
    return cells.groupBy(*kept, "_file", "_row").agg(*values).drop("_file", "_row")


def require_columns(df: DataFrame, required: list = REQUIRED) -> DataFrame:
    """Keeps the required columns, raising MissingColumnsError naming the absent ones."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; found {df.columns}")
    return df.select(*required)


def map_columns(df: DataFrame, premise_col: str, hypothesis_col: str, label_col: str) -> DataFrame:
    """Renames three caller-named columns to premise, hypothesis and label."""
    return require_columns(df, [premise_col, hypothesis_col, label_col]).select(
        F.col(premise_col).alias("premise"), F.col(hypothesis_col).alias("hypothesis"), F.col(label_col).alias("label")
    )


def load_splits(spark: SparkSession, paths: dict) -> DataFrame:
    """Named splits as one DataFrame: split, premise, hypothesis, raw label text and
    its canonical class id (null when it cannot be mapped)."""
    parts = []
    for name, path in paths.items():
        df = require_columns(read_split(spark, path))
        parts.append(
            df.select(
                F.lit(name).alias("split"),
                F.col("premise").cast("string").alias("premise"),
                F.col("hypothesis").cast("string").alias("hypothesis"),
                F.col("label").cast("string").alias("raw_label"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("label", canonical_label(F.col("raw_label")))


class LabelRangeError(ValueError):
    """Raised when a split file has labels that aren't a class."""


def _refuse_labels(path: str, bad: DataFrame) -> None:
    """Raises LabelRangeError naming the labels in `bad`, if there are any."""
    distinct = bad.select(F.col(bad.columns[0]).cast("string").alias("label")).distinct()
    listed = [r[0] for r in distinct.orderBy("label").take(LISTED_LABELS + 1)]
    if listed:
        more = f" and {distinct.count() - LISTED_LABELS} more" if len(listed) > LISTED_LABELS else ""
        raise LabelRangeError(f"{path} has labels that are no class: {listed[:LISTED_LABELS]}{more}")


def load_mapped_splits(spark: SparkSession, paths: dict, columns: tuple[str, str, str], labels: dict[str, int], keep: tuple = ()) -> DataFrame:
    """Named splits of files with other column and label names: `keep`, split, premise, hypothesis, label.

    `columns` names the premise, hypothesis and label columns and `labels` the class of each label, both
    matched exactly. Texts stay as written and further columns go. A file that lacks a column or has a label that the map
    lacks raises an error that names it.
    """
    parts = []
    for name, path in paths.items():
        rows = read_split(spark, path)
        require_columns(rows, [*columns, *keep])
        text = lambda column: F.col(f"`{column}`").cast("string")
        if _format_of(path) in ("csv", "tsv"):  # Spark reads an empty field without quotes as null
            rows = rows.fillna("", list(columns[:2]))
        label = mapped_label(text(columns[2]), labels)
        _refuse_labels(path, rows.filter(label.isNull()).select(text(columns[2])))
        own = [text(columns[0]).alias("premise"), text(columns[1]).alias("hypothesis"), label.cast("int").alias("label")]
        parts.append(rows.select(*keep, F.lit(name).alias("split"), *own))
    return reduce(DataFrame.unionByName, parts)


def load_benchmark_splits(spark: SparkSession, paths: dict, normalise: bool = True, keep: tuple = ()) -> DataFrame:
    """Named splits as one strict table: `keep`, split, premise, hypothesis, label.

    Texts are put in canonical form unless `normalise` is off, which leaves them as
    written. `keep` names further columns of the files, such as partition folders. A missing file, an
    unknown file type, a missing column or a label outside the classes raises an error.
    """
    parts = []
    for name, path in paths.items():
        rows = read_split(spark, path)
        require_columns(rows, [*REQUIRED, *keep])
        label = F.expr("try_cast(label AS int)")
        whole = F.expr("try_cast(label AS double)") == label
        _refuse_labels(path, rows.filter(~F.coalesce(whole & is_valid_label(label), F.lit(False))).select("label"))
        if _format_of(path) in ("csv", "tsv"):  # Spark reads an empty field without quotes as null
            rows = rows.fillna("", ["premise", "hypothesis"])
        texts = [(normalise_text(F.col(c)) if normalise else F.col(c)).alias(c) for c in ("premise", "hypothesis")]
        parts.append(rows.select(*keep, F.lit(name).alias("split"), *texts, label.alias("label")))
    return reduce(DataFrame.unionByName, parts)


def write_splits(df: DataFrame, path: str) -> None:
    """Writes premise, hypothesis and label as Parquet, one folder per split."""
    df.select("split", "premise", "hypothesis", "label").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("split").parquet(path)


def fingerprint_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """SHA-256 of every file matching `path_glob`: path, size_bytes, sha256.

    Uses Spark's binaryFile source, which reads each file whole in one task; files
    over 2 GiB are beyond what it can read.
    """
    files = spark.read.format("binaryFile").load(path_glob)
    return files.select("path", F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256"))
