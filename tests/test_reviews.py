"""Leak-free accuracy, giveaway words, split difficulty, the strict split loader and the script
gate against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
import regex

import brute_force as brute
from conftest import data_dir
from paireval import jobs
from paireval.sources import files


def _same(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(brute.isclose(a, b) for a, b in zip(got[key], values, strict=True)), (key, got[key], values)


def _words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text)


def _accepted(folder):
    """(dataset, split, premise, hypothesis, label) of canonical benchmark rows."""
    for r in brute.table(folder, "pairs"):
        premise, hypothesis = brute.canonical(r["premise"]), brute.canonical(r["hypothesis"])
        if r["label"] in (0, 1, 2) and premise and hypothesis:
            yield r["dataset_id"], r["split"], premise, hypothesis, r["label"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_leak_free_accuracy(spark, name):
    folder = data_dir(name)
    premises, whole, texts, gold = set(), set(), {}, {}
    for r in brute.table(folder, "pairs"):
        own = r["dataset_id"], brute.canonical(r["premise"]), brute.canonical(r["hypothesis"])
        texts["benchmark", r["pair_id"]], gold["benchmark", r["pair_id"]] = own, r["label"]
        if r["split"] == "train":
            premises.add(own[:2])
            whole.add(own)
    for i, (_, dataset, premise, hypothesis, label) in brute.native_records(folder).items():
        texts["native", i], gold["native", i] = (dataset, premise, hypothesis), label
    rows = {(p["run_id"], p["step"], p["split"], p["example_id"]): p["logits"] for p in brute.table(folder, "predictions")}
    groups = defaultdict(list)
    for (run, step, split, example), logits in rows.items():
        key = "native" if split == "native" else "benchmark", example
        if gold.get(key) in (0, 1, 2):
            own = texts[key]
            seen = {"premise": own[1] is not None and own[:2] in premises, "pair": None not in own and own in whole}
            for match, was_seen in seen.items():
                groups[run, step, split, match].append((was_seen, brute.argmax(logits) == gold[key]))
    want = {}
    for key, found in groups.items():
        unseen = [right for seen, right in found if not seen]
        accuracy = 100 * sum(right for _, right in found) / len(found)
        rest = 100 * sum(unseen) / len(unseen) if unseen else None
        want[key] = len(found), len(found) - len(unseen), accuracy, rest, None if rest is None else accuracy - rest
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.leak_free_accuracy(spark, folder).collect()}
    _same(got, want)
    assert any(v[1] for v in got.values())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_label_giveaway_words(spark, name):
    folder = data_dir(name)
    base, rows = defaultdict(Counter), defaultdict(Counter)
    for dataset, split, _, hypothesis, label in _accepted(folder):
        if split == "train":
            base[dataset][label] += 1
            for word in set(_words(hypothesis)):
                rows[dataset, word][label] += 1
    want = {}
    for (dataset, word), labels in rows.items():
        n = labels.total()
        for label, count in labels.items():
            p = base[dataset][label] / base[dataset].total()
            z = None if p == 1 else (count / n - p) / math.sqrt(p * (1 - p) / n)
            want[dataset, word, label] = n, count, count / n, p, z
    found = jobs.label_giveaway_words(spark, folder).collect()
    assert len(found) == len(want)
    _same({tuple(r[:3]): tuple(r[3:]) for r in found}, want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_split_difficulty_profile(spark, name, out_dir):
    folder = data_dir(name)
    examples = list(_accepted(folder))
    examples += [(d, "native_test", p, h, label) for _, d, p, h, label in brute.native_records(folder).values()]
    trained = {(d, w) for d, split, p, h, _ in examples if split == "train" for w in _words(p) + _words(h)}
    groups = defaultdict(list)
    for dataset, split, premise, hypothesis, label in examples:
        groups[dataset, split, label].append((_words(premise), _words(hypothesis)))
    want = {}
    for key, own in groups.items():
        shared = [len(set(h) & set(p)) / len(set(h)) for p, h in own if h]
        words = [w for p, h in own for w in p + h]
        want[key] = (
            len(own),
            sum(len(p) for p, _ in own) / len(own),
            sum(len(h) for _, h in own) / len(own),
            sum(shared) / len(shared) if shared else None,
            sum((key[0], w) not in trained for w in words) / len(words) if words else None,
        )
    found = jobs.split_difficulty_profile(spark, folder, out_dir).collect()
    _same({tuple(r[:3]): tuple(r[3:]) for r in found}, want)


def test_strict_loader_normalises_unless_told_not_to(spark, tmp_path):
    path = str(tmp_path / "test.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('premise,hypothesis,label\n" a  b\n",,2\n')
    loaded = [tuple(r) for r in files.load_benchmark_splits(spark, {"test": path}).collect()]
    as_written = [tuple(r) for r in files.load_benchmark_splits(spark, {"test": path}, normalise=False).collect()]
    assert loaded == [("test", "a b", "", 2)]
    assert as_written == [("test", " a  b\n", "", 2)]


@pytest.mark.parametrize(
    "content, error, named",
    [("premise,label\na,1\n", files.MissingColumnsError, "hypothesis"), ("premise,hypothesis,label\na,b,7\n", files.LabelRangeError, "7")],
)
def test_strict_loader_refuses_bad_files(spark, tmp_path, content, error, named):
    path = tmp_path / "test.csv"
    path.write_text(content)
    with pytest.raises(error, match=named):
        files.load_benchmark_splits(spark, {"test": str(path)})
