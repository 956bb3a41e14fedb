"""Parsing of hand-annotated files delivered as raw bytes in a table.

Each row of the input holds one whole file (`content`, UTF-8) and its format:
'csv', 'tsv', 'jsonl' or 'json'. Parsing stays inside the JVM and inside the row:
records are split out with regular expressions and `from_json`, so no file is
ever gathered on the driver or regrouped through a shuffle.

The parsed form is one row per file: (file_id, dataset_id, header, records). The
header holds the field names of a delimited file as written, repeated ones
included; it is null for JSON, whose names stand in the records. Each record is (row_index, entries) and entries is array<struct<field, value>> in
the file's own field order, with field names exactly as written. Keeping a
file's records in its row lets per-file checks (which fields the file has) run
without a shuffle. `explode_records` gives one row per record and `long_form`
one row per field value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_TYPE = "array<struct<field:string,value:string>>"
RECORDS_TYPE = "array<struct<row_index:bigint,entries:array<struct<field:string,value:string>>>>"

# A quoted part, which may hold separators, doubled quotes and line breaks. A quote
# has that meaning only at the start of a field; elsewhere it is an ordinary character.
_QUOTED = r'"(?:[^"]++|"")*+"'

# Whatever stands between two numbers of a JSON text (strings as a whole), and a number.
_BEFORE_NUMBER = r'\G((?:[^"\d\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+\-]*+)'


def _field_pattern(sep: str) -> str:
    return f"(?:{_QUOTED}[^{sep}\\r\\n]*+|[^{sep}\\r\\n]*+)"


def _record_pattern(sep: str) -> str:
    field = _field_pattern(sep)
    return rf"({field}(?:{sep}{field})*+)(?:\r\n|\n|\r|\z)"


def _unquote(field: Column) -> Column:
    # Text behind the closing quote belongs to the field as it stands.
    inner = F.regexp_extract(field, f"(?s)^({_QUOTED})", 1)
    text = F.replace(F.substring(inner, F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"'))
    return F.when(F.length(inner) >= 2, F.concat(text, F.substring(field, F.length(inner) + 1, F.length(field)))).otherwise(field)


def _split_fields(record: Column, sep: str) -> Column:
    # With a separator before the first field too, no match is ever empty.
    fields = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f"{sep}({_field_pattern(sep)})"), 1)
    return F.transform(fields, _unquote)


def _numbers_as_text(document: Column) -> Column:
    """The JSON text with its numbers in quotes, so that they are read as they are written."""
    return F.regexp_replace(document, _BEFORE_NUMBER, '$1"$2"')


def _text(files: DataFrame) -> DataFrame:
    return files.withColumn("_text", F.decode("content", "UTF-8"))


def _record(row_index, entries) -> Column:
    return F.struct(row_index.cast("bigint").alias("row_index"), entries.alias("entries"))


def _file_rows(files: DataFrame, fmt: str, records: Column, header: Column | None = None) -> DataFrame:
    chosen = _text(files.filter(F.col("file_format") == fmt))
    names = (F.lit(None) if header is None else header).cast("array<string>").alias("header")
    return chosen.select("file_id", "dataset_id", names, records.cast(RECORDS_TYPE).alias("records"))


def _delimited_record(sep: str):
    """Function of (line with its file's header, index) building one record.

    The header travels inside each element, so the lambda reads only its own
    arguments and never re-evaluates a whole-file expression per record.
    """

    def record(item, i):
        header, values = item["header"], _split_fields(item["line"], sep)
        n = F.least(F.size(header), F.size(values))
        entries = F.zip_with(
            F.slice(header, 1, n), F.slice(values, 1, n), lambda f, v: F.struct(f.alias("field"), v.alias("value"))
        )
        return _record(i, entries)

    return record


def parse_delimited_files(files: DataFrame) -> DataFrame:
    """Per file, the records of 'csv' (comma) and 'tsv' (tab) files, RFC-4180 quoting.

    The first record is the header. Blank lines are skipped. A record with fewer
    values than the header has no entry for the missing fields; values beyond the
    header are ignored. row_index counts data records from 0 in file order.
    """
    parts = []
    for fmt, sep in (("csv", ","), ("tsv", "\t")):
        lines = F.filter(F.regexp_extract_all("_text", F.lit(_record_pattern(sep)), 1), lambda r: F.length(r) > 0)
        header = _split_fields(F.try_element_at(lines, F.lit(1)), sep)
        data = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
        with_header = F.zip_with(
            data, F.array_repeat(header, F.size(data)), lambda line, h: F.struct(line.alias("line"), h.alias("header"))
        )
        parts.append(_file_rows(files, fmt, F.transform(with_header, _delimited_record(sep)), header))
    return parts[0].unionByName(parts[1])


def _map_entries(m: Column) -> Column:
    return F.coalesce(
        F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value"))),
        F.array().cast(ENTRY_TYPE),
    )


def parse_jsonl_files(files: DataFrame) -> DataFrame:
    """Per file, the records of 'jsonl' files: one object per non-empty line, numbers kept as text."""
    lines = F.filter(F.split(_numbers_as_text(F.col("_text")), r"\r?\n"), lambda line: F.length(F.trim(line)) > 0)
    records = F.transform(lines, lambda line, i: _record(i, _map_entries(F.from_json(line, "map<string,string>"))))
    return _file_rows(files, "jsonl", records)


def parse_json_files(files: DataFrame) -> DataFrame:
    """Per file, the records of 'json' files: an array of objects, or {field: {index: value}}.

    The column form is flattened to (index, field, value) cells and regrouped by
    record, so no per-record step re-reads the whole document.
    """
    is_array = F.ltrim(F.col("_text")).startswith("[")
    text = _text(files.filter(F.col("file_format") == "json")).withColumn("_text", _numbers_as_text(F.col("_text")))

    arrays = text.filter(is_array).select(
        "file_id",
        "dataset_id",
        F.transform(
            F.from_json("_text", "array<map<string,string>>"), lambda m, i: _record(i, _map_entries(m))
        ).cast(RECORDS_TYPE).alias("records"),
    )

    columns = F.from_json("_text", "map<string,map<string,string>>")
    cells = F.flatten(
        F.transform(
            F.map_entries(columns),
            lambda e: F.transform(
                F.map_entries(e["value"]),
                lambda x: F.struct(x["key"].alias("index"), e["key"].alias("field"), x["value"].alias("value")),
            ),
        )
    )
    flat = text.filter(~is_array).select("file_id", "dataset_id", F.inline_outer(cells))
    per_record = flat.filter(F.col("index").isNotNull()).groupBy("file_id", "dataset_id", "index").agg(
        F.collect_list(F.struct("field", "value")).alias("entries")
    )
    per_file = per_record.groupBy("file_id", "dataset_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("index").cast("bigint").alias("row_index"), "entries"))).alias("records")
    )
    empty_documents = flat.filter(F.col("index").isNull()).select(
        "file_id", "dataset_id", F.array().cast(RECORDS_TYPE).alias("records")
    )
    columns_form = per_file.select("file_id", "dataset_id", F.col("records").cast(RECORDS_TYPE).alias("records"))
    parsed = arrays.unionByName(columns_form).unionByName(empty_documents)
    return parsed.select("file_id", "dataset_id", F.lit(None).cast("array<string>").alias("header"), "records")


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file of any supported format: file_id, dataset_id, header and records."""
    return parse_delimited_files(files).unionByName(parse_jsonl_files(files)).unionByName(parse_json_files(files))


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record: file_id, dataset_id, row_index, entries.

    inline_outer plus a null filter, rather than inline, keeps Catalyst from
    pushing an inferred size filter into (and so repeating) the parsing.
    """
    rows = parsed.select("file_id", "dataset_id", F.inline_outer("records"))
    return rows.filter(F.col("row_index").isNotNull())


def parse_delimited(files: DataFrame) -> DataFrame:
    """Records of 'csv' and 'tsv' files, one row per record."""
    return explode_records(parse_delimited_files(files))


def parse_jsonl(files: DataFrame) -> DataFrame:
    """Records of 'jsonl' files, one row per record."""
    return explode_records(parse_jsonl_files(files))


def parse_json(files: DataFrame) -> DataFrame:
    """Records of 'json' files, one row per record."""
    return explode_records(parse_json_files(files))


def parse_records(files: DataFrame) -> DataFrame:
    """Records of every supported format, one row per record."""
    return explode_records(parse_files(files))


def long_form(records: DataFrame) -> DataFrame:
    """One row per (file_id, row_index, field) with the raw value."""
    cells = records.select("file_id", "row_index", F.inline_outer("entries"))
    return cells.filter(F.col("field").isNotNull())
