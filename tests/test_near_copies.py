"""Near copies of training pairs against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
import unicodedata

import brute_force as bf
import pytest

from paireval import jobs


def _plain(text):
    text = unicodedata.normalize("NFC", text or "").lower()
    return " ".join("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split())


def _pieces(text):
    return {text[i : i + 3] for i in range(len(text) - 2)} or {text}


def _expected(rows, least=0.7):
    """Best similarity of every example to a train row of its dataset, where it is high enough."""
    sets = [(d, s, i, _pieces(_plain(p)), _pieces(_plain(h))) for d, s, i, p, h in rows if _plain(p) and _plain(h)]
    train: dict = {}
    for d, s, i, p, h in sets:
        if s == "train":
            train.setdefault(d, {})[i] = (p, h)
    jaccard = lambda a, b: len(a & b) / len(a | b)
    best = {}
    for d, s, i, p, h in sets:
        if s != "train":
            found = max((min(jaccard(h, b), jaccard(p, a)) if len(h & b) * 2 > len(h) else 0 for a, b in train.get(d, {}).values()), default=0)
            if found >= least:
                best[s, i] = found
    return best, {(d, i): x for d, own in train.items() for i, x in own.items()}, {(s, i): (p, h) for _, s, i, p, h in sets}


def _check(found, rows):
    best, train, examples = _expected(rows)
    got = {(r.split, r.example_id): r for r in found}
    assert len(got) == len(found) and set(got) <= set(best)
    assert len(got) >= 0.95 * len(best) and all(key in got for key, s in best.items() if s == 1)
    for key, r in got.items():
        (a, b), (p, h) = train[r.dataset_id, r.train_pair_id], examples[key]
        assert r.similarity == pytest.approx(min(len(a & p) / len(a | p), len(b & h) / len(b | h)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_on_tables(spark, folder, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r["dataset_id"], r["split"], r["pair_id"], r["premise"], r["hypothesis"]) for r in bf.table(root, "pairs")]
    rows += [(d, "native_test", i, p, h) for i, (_, d, p, h, _) in bf.native_records(root).items()]
    _check(jobs.near_copy_leaks(spark, root, out_dir).collect(), rows)
