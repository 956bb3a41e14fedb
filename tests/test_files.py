"""Split files of every format load into one canonical table; splits write back."""

from __future__ import annotations

import hashlib
import json
import os

import pytest

from paireval.sources import files

# Made-up rows for the test: a premise with a comma, doubled quotes and a line
# break, string and numeric labels, and one unmappable label.
ROWS = [
    ('a, "quoted"\nline', "h1", "Entailment"),
    ("p2", "h2", "1"),
    ("p3", "h3", "2.0"),
    ("p4", "h4", "maybe"),
]


def _write(folder: str, fmt: str) -> str:
    path = os.path.join(folder, f"split.{fmt}")
    with open(path, "w", encoding="utf-8", newline="") as f:
        if fmt in ("csv", "tsv"):
            import csv

            writer = csv.writer(f, delimiter="," if fmt == "csv" else "\t")
            writer.writerow(["premise", "hypothesis", "label"])
            writer.writerows(ROWS)
        elif fmt == "jsonl":
            for p, h, label in ROWS:
                f.write(json.dumps({"premise": p, "hypothesis": h, "label": label}) + "\n")
        else:
            json.dump([{"premise": p, "hypothesis": h, "label": label} for p, h, label in ROWS], f)
    return path


@pytest.mark.parametrize("fmt", ["csv", "tsv", "jsonl", "json"])
def test_every_format_loads_the_same_rows(spark, tmp_path, fmt):
    path = _write(str(tmp_path), fmt)
    df = files.load_splits(spark, {"test": path})
    got = sorted((r.premise, r.hypothesis, r.raw_label, r.label) for r in df.collect())
    assert got == sorted([(p, h, label, {"Entailment": 0, "1": 1, "2.0": 2}.get(label)) for p, h, label in ROWS])


def test_missing_columns_and_mapping(spark, tmp_path):
    df = spark.createDataFrame([("x", "y", "0")], "sentence1 string, sentence2 string, gold string")
    with pytest.raises(files.MissingColumnsError):
        files.require_columns(df)
    mapped = files.map_columns(df, "sentence1", "sentence2", "gold")
    assert mapped.columns == ["premise", "hypothesis", "label"]


def test_write_splits_round_trip_and_fingerprints(spark, tmp_path):
    train = _write(str(tmp_path), "csv")
    loaded = files.load_splits(spark, {"train": train, "test": _write(str(tmp_path), "jsonl")})
    out = str(tmp_path / "splits")
    files.write_splits(loaded, out)
    back = files.read_split(spark, out, "parquet")
    assert back.count() == 2 * len(ROWS)
    assert {"split=test", "split=train"} <= set(os.listdir(out))
    prints = {os.path.basename(r.path): r for r in files.fingerprint_files(spark, str(tmp_path / "split.*")).collect()}
    with open(train, "rb") as f:
        content = f.read()
    assert prints["split.csv"].sha256 == hashlib.sha256(content).hexdigest()
    assert prints["split.csv"].size_bytes == len(content)


def test_unknown_extension_is_rejected(spark):
    with pytest.raises(ValueError):
        files.read_split(spark, "/nowhere/split.xlsx")


@pytest.mark.parametrize(
    "name, content",
    [
        ("a.json", '{"Text A": {"0": "a\\n", "1": ""}, "Text B": {"0": " b", "1": "c"}, "Gold": {"0": "yes", "1": "no"}, "x": {"0": 1, "1": null}}'),
        ("b.json", '\n[{"Text A": "a\\n", "Text B": " b", "Gold": "yes"}, {"Text A": "", "Text B": "c", "Gold": "no", "x": 1}]'),
        ("c.tsv", 'Text A\tText B\tGold\n"a\n"\t b\tyes\n\tc\tno\n'),
    ],
)
def test_files_with_other_names(spark, tmp_path, name, content):
    path = tmp_path / name
    path.write_text(content)
    columns = ("Text A", "Text B", "Gold")
    load = lambda columns, labels: files.load_mapped_splits(spark, {"test": str(path)}, columns, labels)
    found = load(columns, {"yes": 0, "no": 2}).collect()
    assert sorted(tuple(r) for r in found) == [("test", "", "c", 2), ("test", "a\n", " b", 0)]
    with pytest.raises(files.LabelRangeError, match="no"):
        load(columns, {"yes": 0, "No": 2})
    with pytest.raises(files.MissingColumnsError, match="Text A"):
        load(("text a", *columns[1:]), {"yes": 0, "no": 2})
