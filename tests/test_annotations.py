"""Parsing of annotation files, alias resolution and canonical native records."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime

import pytest

from conftest import data_dir
from paireval.operators import annotations
from paireval.sources.annotation import long_form, parse_files, parse_records
from paireval.sources.tables import SCHEMAS, read_table

# The file contents below are made up for the tests.
CSV = (
    'id, Sentence1 ,TEXT_B,Class\n'
    '1,"a, b","say ""hi""\nthere",E\n'
    '2,,plain,Neither\n'
    '3,only premise\n'
    '\n'
    '4,"ୋ x","y",maybe\n'
)
TSV = "id\tpremise\tsent2\tlabel\tgold\n5\tp\th\t0\t1\n"
JSONL = '{"id": 6, "Premise": "p6", "hypothesis": " h6 ", "labels": 2}\n\n{"id": 7, "Premise": "p7", "hypothesis": null, "labels": "c"}\n'
JSON_ARRAY = '[{"id": 8, "context": "p8", "text_b": "h8", "annotation": 1.0}, {"id": 9, "context": "p9", "text_b": "\\t", "annotation": "n"}]'
JSON_COLUMNS = '{"id": {"0": 10, "1": 11}, "premise": {"0": "p10", "1": "p11"}, "label": {"0": "e", "1": "contradiction"}}'


@pytest.fixture(scope="module")
def files(spark):
    when = datetime(2026, 1, 1)
    rows = [
        (101, 1, "a.csv", "csv", bytearray(CSV.encode()), when),
        (102, 1, "b.tsv", "tsv", bytearray(TSV.encode()), when),
        (103, 2, "c.jsonl", "jsonl", bytearray(JSONL.encode()), when),
        (104, 2, "d.json", "json", bytearray(JSON_ARRAY.encode()), when),
        (105, 3, "e.json", "json", bytearray(JSON_COLUMNS.encode()), when),
    ]
    return spark.createDataFrame(rows, SCHEMAS["annotation_files"])


def test_delimited_fields_keep_quotes_commas_and_newlines(spark, files):
    cells = {(r.file_id, r.row_index, r.field): r.value for r in long_form(parse_records(files)).collect()}
    assert cells[(101, 0, " Sentence1 ")] == "a, b"
    assert cells[(101, 0, "TEXT_B")] == 'say "hi"\nthere'
    assert cells[(101, 1, " Sentence1 ")] == ""
    assert (101, 2, "TEXT_B") not in cells
    assert cells[(101, 3, " Sentence1 ")] == "ୋ x"
    assert cells[(102, 0, "gold")] == "1"


def test_json_values_keep_their_text(spark, files):
    cells = {(r.file_id, r.row_index, r.field): r.value for r in long_form(parse_records(files)).collect()}
    assert cells[(103, 0, "labels")] == "2"
    assert cells[(103, 1, "hypothesis")] is None
    assert (103, 2, "id") not in cells
    assert cells[(104, 0, "annotation")] == "1.0"
    assert cells[(105, 1, "label")] == "contradiction"


def test_alias_resolution_and_file_status(spark, files):
    rows = annotations.resolve_column_aliases(parse_files(files)).collect()
    status = {r.file_id: r.file_status for r in rows}
    canonical = {(r.file_id, r.field): r.canonical for r in rows}
    assert canonical[(101, " Sentence1 ")] == "premise"
    assert canonical[(101, "TEXT_B")] == "hypothesis"
    assert canonical[(101, "Class")] == "label"
    assert canonical[(101, "id")] is None
    assert status == {101: "ok", 102: "ambiguous", 103: "ok", 104: "ok", 105: "missing"}
    missing = {(r.file_id, r.missing_column) for r in annotations.require_columns(parse_files(files)).collect()}
    assert missing == {(105, "hypothesis")}


def test_native_records_accept_reject_and_quarantine(spark, files):
    accepted, rejected, quarantined = annotations.native_records(parse_files(files))
    got = {r.record_id: (r.premise, r.hypothesis, r.label) for r in accepted.collect()}
    assert got == {1: ("a, b", 'say "hi" there', 0), 6: ("p6", "h6", 2), 8: ("p8", "h8", 1)}
    assert {(r.file_id, r.reason) for r in rejected.collect()} == {(102, "ambiguous"), (105, "missing")}
    reasons = {r.record_id: r.reason for r in quarantined.collect()}
    assert reasons == {2: "empty_text", 3: "label", 4: "label", 7: "empty_text", 9: "empty_text"}


def test_label_map_and_canonical_labels(spark, files):
    records = parse_files(files)
    canon = {r.record_id: (r.raw, r.label_id, r.valid) for r in annotations.canonicalise_labels(records).collect()}
    assert canon[1] == ("E", 0, True)
    assert canon[4] == ("maybe", None, False)
    assert canon[8] == ("1.0", 1, True)
    mapped = {r.record_id: r.label_id for r in annotations.apply_label_map(records).collect()}
    assert mapped[1] is None and mapped[2] is None


def as_text(value):
    return None if value is None else (value if isinstance(value, str) else json.dumps(value))


def _python_cells(content: bytes, fmt: str):
    text = content.decode("utf-8")
    out = []
    if fmt in ("csv", "tsv"):
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="," if fmt == "csv" else "\t") if r]
        for i, record in enumerate(records[1:]):
            out += [(i, f, v) for f, v in zip(records[0], record)]
        return out
    if fmt == "jsonl":
        for i, line in enumerate(l for l in text.splitlines() if l.strip()):
            out += [(i, k, as_text(v)) for k, v in json.loads(line).items()]
        return out
    doc = json.loads(text)
    if isinstance(doc, list):
        for i, obj in enumerate(doc):
            out += [(i, k, as_text(v)) for k, v in obj.items()]
    else:
        for k, column in doc.items():
            out += [(int(i), k, as_text(v)) for i, v in column.items()]
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_parsing_equals_python_readers_on_delivered_files(spark, folder):
    files = read_table(spark, data_dir(folder), "annotation_files")
    got = sorted(
        ((r.file_id, r.row_index, r.field, r.value) for r in long_form(parse_records(files)).collect()),
        key=lambda x: (x[0], x[1], x[2], x[3] or ""),
    )
    want = []
    for f in files.collect():
        want += [(f.file_id, *cell) for cell in _python_cells(bytes(f.content), f.file_format)]
    assert got == sorted(want, key=lambda x: (x[0], x[1], x[2], x[3] or ""))
