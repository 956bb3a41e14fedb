"""Hand-annotated files: column aliases, label mapping and canonical records.

Files arrive with their own header spellings and label words. This module maps
every field name to premise, hypothesis or label, marks each file 'ok',
'missing' or 'ambiguous', and turns the records of the 'ok' files into
canonical native pairs with integer labels. Work is per file and per record;
each file is one row, so nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_ALIASES, DEFAULT_LABEL_MAP, canonical_label, literal_map, mapped_label
from paireval.functions.text import is_empty_text, normalise_text, strip

CANONICAL_COLUMNS = ["premise", "hypothesis", "label"]

# Accepted header spellings of each canonical column, compared after trimming
# and lower-casing.
COLUMN_ALIASES = {
    "premise": "premise",
    "sentence1": "premise",
    "sent1": "premise",
    "text_a": "premise",
    "context": "premise",
    "premise_odia": "premise",
    "hypothesis": "hypothesis",
    "sentence2": "hypothesis",
    "sent2": "hypothesis",
    "text_b": "hypothesis",
    "hypothesis_odia": "hypothesis",
    "label": "label",
    "gold_label": "label",
    "gold": "label",
    "annotation": "label",
    "labels": "label",
    "class": "label",
}

# Name of the record id field, compared after trimming and lower-casing.
ID_FIELD = "id"


def canonical_column(field, aliases: dict = COLUMN_ALIASES):
    """Canonical column a raw field name maps to, or null."""
    return F.try_element_at(literal_map(aliases), F.lower(strip(field)))


def _is_canonical(name: str):
    return lambda column: column["canonical"] == name


def _field_of(columns, canonical: str):
    chosen = F.filter(columns, _is_canonical(canonical))
    return F.try_element_at(chosen, F.lit(1))["field"]


def file_columns(parsed: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """Adds, per file row of `parse_files`, its fields with their canonical names
    (`columns`), the field chosen for each canonical column and for the record id,
    and `file_status`: 'ambiguous' when two fields map to one canonical name, else
    'missing' when a canonical name has no field, else 'ok'. Everything is
    computed inside the file's row."""
    keys = F.array_distinct(F.flatten(F.transform("records", lambda r: F.transform(r["entries"], lambda e: e["field"]))))
    fields = F.coalesce("header", keys, F.array().cast("array<string>"))  # a document that can't be parsed has none
    columns = F.transform(fields, lambda f: F.struct(f.alias("field"), canonical_column(f, aliases).alias("canonical")))
    out = parsed.withColumn("columns", columns)
    counts = [F.size(F.filter("columns", _is_canonical(c))) for c in CANONICAL_COLUMNS]
    ambiguous = F.greatest(*counts) > 1
    missing = F.least(*counts) == 0
    id_field = F.try_element_at(F.filter("columns", lambda x: F.lower(strip(x["field"])) == ID_FIELD), F.lit(1))["field"]
    out = out.select(
        "*",
        *[_field_of(F.col("columns"), c).alias(f"{c}_field") for c in CANONICAL_COLUMNS],
        id_field.alias("id_field"),
        F.when(ambiguous, "ambiguous").when(missing, "missing").otherwise("ok").alias("file_status"),
    )
    return out


def resolve_column_aliases(parsed: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """One row per (file_id, field) of a file's header or keys, with its canonical
    name (null when none) and the file's status."""
    files = file_columns(parsed, aliases)
    fields = files.select("file_id", "file_status", F.inline_outer(F.array_distinct("columns"))).filter(F.col("field").isNotNull())
    return fields.select("file_id", "field", "canonical", "file_status")


def require_columns(parsed: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """One row per file and canonical column that no field of the file maps to."""
    files = file_columns(parsed, aliases)
    wanted = F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])
    have = F.transform("columns", lambda x: x["canonical"])
    missing = files.select("file_id", F.explode_outer(F.array_except(wanted, have)).alias("missing_column"))
    return missing.filter(F.col("missing_column").isNotNull())


def _value(field_col: str):
    # Value of the record's field whose raw name is held in column `field_col`.
    return F.try_element_at(
        F.filter("entries", lambda e: e["field"] == F.col(field_col)),
        F.lit(1),
    )["value"]


def _ok_records(parsed: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    # The status test sits inside the generator's input rather than in a filter:
    # a filter on it would be pushed below the projections with the whole parse
    # inlined into the predicate, parsing every file twice.
    files = file_columns(parsed, aliases)
    ok_records = F.when(F.col("file_status") == "ok", F.col("records"))
    rows = files.select(
        "file_id", "dataset_id", "premise_field", "hypothesis_field", "label_field", "id_field", F.inline_outer(ok_records)
    )
    return rows.filter(F.col("row_index").isNotNull())


def raw_records(parsed: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """Records of 'ok' files with their raw id, premise, hypothesis and label values."""
    return _ok_records(parsed, aliases).select(
        "file_id",
        "dataset_id",
        "row_index",
        _value("id_field").try_cast("bigint").alias("record_id"),
        _value("premise_field").alias("premise"),
        _value("hypothesis_field").alias("hypothesis"),
        _value("label_field").alias("raw"),
    )


def canonicalise_labels(parsed: DataFrame, aliases: dict = LABEL_ALIASES) -> DataFrame:
    """Class id of every raw label in records of 'ok' files; valid is false when unmapped."""
    raw = raw_records(parsed)
    label_id = canonical_label(F.col("raw"), aliases)
    return raw.select("record_id", "file_id", "raw", label_id.alias("label_id"), label_id.isNotNull().alias("valid"))


def apply_label_map(parsed: DataFrame, mapping: dict = DEFAULT_LABEL_MAP) -> DataFrame:
    """Class id through an exact, case-sensitive dictionary; mapped is false when not covered."""
    raw = raw_records(parsed)
    label_id = mapped_label(F.col("raw"), mapping)
    return raw.select("record_id", "raw", label_id.alias("label_id"), label_id.isNotNull().alias("mapped"))


def native_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Canonical native pairs, rejected files and quarantined records.

    `parsed` is one row per file (`parse_files`). Returns (accepted,
    rejected_files, quarantined):
    accepted: record_id, file_id, dataset_id, premise, hypothesis, label (canonical texts);
    rejected_files: file_id, reason ('missing' or 'ambiguous');
    quarantined: record_id, file_id, dataset_id, reason ('label' or 'empty_text').
    A file's status is computed in its own row, so none of this shuffles.
    """
    files = file_columns(parsed)
    reasons = F.when(F.col("file_status") != "ok", F.array(F.col("file_status")))
    rejected = files.select("file_id", F.explode_outer(reasons).alias("reason")).filter(F.col("reason").isNotNull())
    raw = _ok_records(parsed).select(
        "file_id",
        "dataset_id",
        _value("id_field").try_cast("bigint").alias("record_id"),
        normalise_text(_value("premise_field")).alias("premise"),
        normalise_text(_value("hypothesis_field")).alias("hypothesis"),
        canonical_label(_value("label_field")).alias("label"),
    )
    reason = F.when(F.col("label").isNull(), "label").when(
        is_empty_text(F.col("premise")) | is_empty_text(F.col("hypothesis")), "empty_text"
    )
    tagged = raw.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "record_id", "file_id", "dataset_id", "premise", "hypothesis", "label"
    )
    quarantined = tagged.filter(F.col("reason").isNotNull()).select("record_id", "file_id", "dataset_id", "reason")
    return accepted, rejected, quarantined


def native_gold(accepted: DataFrame) -> DataFrame:
    """(example_id, gold) of canonical native records, for joining predictions."""
    return accepted.select(F.col("record_id").alias("example_id"), F.col("label").alias("gold"))
