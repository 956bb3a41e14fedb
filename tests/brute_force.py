"""Plain-Python versions of the jobs that need annotation files parsed, used as
test oracles: every rule is re-stated here without Spark."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

# Accepted spellings of labels and column names, in lower case.
LABEL_ALIASES = {
    **dict.fromkeys(["entailment", "entail", "entailed", "e", "0"], 0),
    **dict.fromkeys(["neutral", "neither", "n", "1"], 1),
    **dict.fromkeys(["contradiction", "contradict", "contradictory", "c", "2"], 2),
}
COLUMN_ALIASES = {
    **dict.fromkeys(["premise", "sentence1", "sent1", "text_a", "context", "premise_odia"], "premise"),
    **dict.fromkeys(["hypothesis", "sentence2", "sent2", "text_b", "hypothesis_odia"], "hypothesis"),
    **dict.fromkeys(["label", "gold_label", "gold", "annotation", "labels", "class"], "label"),
}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def canonical(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split())


def label_id(raw):
    if raw is None:
        return None
    s = raw.strip()
    if NUMBER.fullmatch(s):
        v = float(s)
        return int(v) if v in (0.0, 1.0, 2.0) else None
    return LABEL_ALIASES.get(s.lower())


def as_text(value):
    return None if value is None else (value if isinstance(value, str) else json.dumps(value))


def records_of(content: bytes, fmt: str):
    """[(row_index, [(field, value), ...]), ...] of one file."""
    text = content.decode("utf-8")
    if fmt in ("csv", "tsv"):
        rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter="," if fmt == "csv" else "\t") if r]
        return [(i, list(zip(rows[0], r))) for i, r in enumerate(rows[1:])]
    if fmt == "jsonl":
        lines = [line for line in text.splitlines() if line.strip()]
        return [(i, [(k, as_text(v)) for k, v in json.loads(line).items()]) for i, line in enumerate(lines)]
    doc = json.loads(text)
    if isinstance(doc, list):
        return [(i, [(k, as_text(v)) for k, v in obj.items()]) for i, obj in enumerate(doc)]
    by_index = defaultdict(list)
    for k, column in doc.items():
        for i, v in column.items():
            by_index[int(i)].append((k, as_text(v)))
    return sorted(by_index.items())


def native_records(folder):
    """Accepted canonical native records: {record_id: (file_id, dataset_id, premise, hypothesis, label)}."""
    out = {}
    for f in table(folder, "annotation_files"):
        records = records_of(f["content"], f["file_format"])
        fields = {name for _, entries in records for name, _ in entries}
        mapped = defaultdict(list)
        for name in fields:
            c = COLUMN_ALIASES.get(name.strip().lower())
            if c:
                mapped[c].append(name)
        if any(len(mapped[c]) != 1 for c in ("premise", "hypothesis", "label")):
            continue
        id_field = next(n for n in fields if n.strip().lower() == "id")
        for _, entries in records:
            values = dict(entries)
            label = label_id(values.get(mapped["label"][0]))
            p = canonical(values.get(mapped["premise"][0]))
            h = canonical(values.get(mapped["hypothesis"][0]))
            if label is None or not p or not h:
                continue
            out[int(values[id_field])] = (f["file_id"], f["dataset_id"], p, h, label)
    return out


def argmax(logits):
    top = max(logits)
    return logits.index(top)


def scored(folder):
    """{(run_id, step, split): [(gold, pred), ...]} over distinct prediction rows with valid gold."""
    gold_pairs = {r["pair_id"]: r["label"] for r in table(folder, "pairs") if r["label"] in (0, 1, 2)}
    gold_native = {rid: v[4] for rid, v in native_records(folder).items()}
    seen = {}
    for r in table(folder, "predictions"):
        seen[(r["run_id"], r["step"], r["split"], r["example_id"])] = r["logits"]
    groups = defaultdict(list)
    for (run, step, split, ex), logits in seen.items():
        gold = (gold_native if split == "native" else gold_pairs).get(ex)
        if gold is not None:
            groups[(run, step, split)].append((gold, argmax(logits)))
    return groups


def accuracy(folder):
    return {g: (len(rows), 100.0 * sum(a == b for a, b in rows) / len(rows)) for g, rows in scored(folder).items()}


def confusion(folder):
    out = {}
    for g, rows in scored(folder).items():
        counts = Counter(rows)
        for i in range(3):
            for j in range(3):
                out[(*g, i, j)] = counts.get((i, j), 0)
    return out


def split_overlap(folder):
    order = ["train", "validation", "test", "native_test"]
    sets = defaultdict(lambda: defaultdict(set))
    present = defaultdict(set)
    for r in table(folder, "pairs"):
        present[r["dataset_id"]].add(r["split"])
        p, h = canonical(r["premise"]), canonical(r["hypothesis"])
        if p is not None and h is not None:
            sets[r["dataset_id"]][r["split"]].add((p, h))
    for _, (_, dataset, p, h, _) in native_records(folder).items():
        present[dataset].add("native_test")
        sets[dataset]["native_test"].add((p, h))
    out = {}
    for dataset, splits in present.items():
        ordered = sorted(splits, key=lambda s: (order.index(s) if s in order else len(order), s))
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                out[(dataset, a, b)] = len(sets[dataset][a] & sets[dataset][b])
    return out


def letter_ratio(text, lo, hi):
    letters = [c for c in text if unicodedata.category(c).startswith("L")]
    return sum(lo <= ord(c) <= hi for c in letters) / len(letters) if letters else 0.0


def native_profile(folder):
    ranges = {d["dataset_id"]: (d["script_lo"], d["script_hi"]) for d in table(folder, "datasets")}
    by = defaultdict(list)
    for _, (_, dataset, p, h, label) in native_records(folder).items():
        by[dataset].append((p, h, label))
    out = {}
    for dataset, rows in by.items():
        lo, hi = ranges[dataset]
        ratios = [letter_ratio(t, lo, hi) for p, h, _ in rows for t in (p, h)]
        counts = Counter(label for _, _, label in rows)
        mean = sum(ratios) / len(ratios)
        out[dataset] = (len(rows), counts[0], counts[1], counts[2], mean, mean >= 0.9)
    return out


def isclose(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
