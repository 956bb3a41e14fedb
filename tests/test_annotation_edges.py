"""Delimited records, headers and JSON numbers that are easy to lose."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from paireval.operators import annotations
from paireval.sources.annotation import long_form, parse_files, parse_records
from paireval.sources.tables import SCHEMAS

# The file contents below are made up for the tests.
DELIMITED = [
    "premise,hypothesis,label,id\n,h,e,31\n,,,\na,,c,\n",
    ",premise,hypothesis,label\n0,p,h,e\n1,q,,n\n",
    'premise,hypothesis,label\n5" tall,a "b" c,e\n"x ""y"" z","1,2\n3",n\r\n"q"tail,w,c',
    'premise,hypothesis,label\n"",\'"\',e\n\n" , ",b"",c\n',
]


def _files(spark, contents, fmt):
    rows = [(i, 1, f"{i}.{fmt}", fmt, bytearray(c.encode()), datetime(2026, 1, 1)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SCHEMAS["annotation_files"])


def test_delimited_records_equal_the_csv_reader(spark):
    for fmt, sep in (("csv", ","), ("tsv", "\t")):
        contents = [c.replace(",", sep) for c in DELIMITED]
        got = {tuple(r) for r in long_form(parse_records(_files(spark, contents, fmt))).collect()}
        want = set()
        for file_id, content in enumerate(contents):
            header, *rows = [r for r in csv.reader(io.StringIO(content, newline=""), delimiter=sep) if r]
            want |= {(file_id, i, f, v) for i, row in enumerate(rows) for f, v in zip(header, row)}
        assert got == want


def test_columns_come_from_the_header(spark):
    contents = ["premise,hypothesis,label\n", "premise,premise,hypothesis,label\na,b,c,e\n", "premise,label\n"]
    parsed = parse_files(_files(spark, contents, "csv"))
    status = {(r.file_id, r.field): r.file_status for r in annotations.resolve_column_aliases(parsed).collect()}
    assert status == {
        **{(0, f): "ok" for f in ("premise", "hypothesis", "label")},
        **{(1, f): "ambiguous" for f in ("premise", "hypothesis", "label")},
        **{(2, f): "missing" for f in ("premise", "label")},
    }
    assert [tuple(r) for r in annotations.require_columns(parsed).collect()] == [(2, "hypothesis")]


def test_json_numbers_stay_as_written(spark):
    record = '{"a": 2.50, "b": 1e2, "c": 123456789012345678901234567890, "d": "x: 1, \\" 2.50", "e-1": -0.0, "f": null, "g": true}'
    want = {"a": "2.50", "b": "1e2", "c": "123456789012345678901234567890", "d": 'x: 1, " 2.50', "e-1": "-0.0", "f": None, "g": "true"}
    for fmt, content in (("jsonl", f"{record}\n\n{record}\n"), ("json", f"[{record}, {record}]")):
        rows = long_form(parse_records(_files(spark, [content], fmt))).collect()
        for index in (0, 1):
            assert {r.field: r.value for r in rows if r.row_index == index} == want
    columns = '{"a": {"0": 2.50, "1": 7}, "b": {"0": "3.10", "1": 1E5}}'
    rows = long_form(parse_records(_files(spark, [columns], "json"))).collect()
    assert {(r.row_index, r.field, r.value) for r in rows} == {(0, "a", "2.50"), (1, "a", "7"), (0, "b", "3.10"), (1, "b", "1E5")}


def test_an_unreadable_document_is_rejected(spark):
    parsed = parse_files(_files(spark, ['[{"premise": "a"', '[{"premise": "a", "hypothesis": "b", "label": "e", "id": 4}]', "no json"], "json"))
    accepted, rejected, _ = annotations.native_records(parsed)
    assert [r.record_id for r in accepted.collect()] == [4]
    assert sorted(tuple(r) for r in rejected.collect()) == [(0, "missing"), (2, "missing")]
    assert annotations.require_columns(parsed).count() == 6
