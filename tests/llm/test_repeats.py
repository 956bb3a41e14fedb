"""Repeated passages, benchmark windows and near copies against brute force."""

from __future__ import annotations

import hashlib
import os
import re
import sys

import numpy as np
import pyarrow as pa

sys.path.insert(0, os.path.dirname(__file__))
import corpus
from paireval.llm import blocks, decontamination, line_windows, set_join


def _without_repeats(texts: dict) -> dict:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        cut = set()
        for i in range(len(filled) - 2):
            window = tuple(lines[j].strip() for j in filled[i : i + 3])
            if window in seen:
                cut |= set(filled[i : i + 3])
            seen.add(window)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in cut) if cut else texts[doc_id]
    return out


def test_later_windows_are_cut(spark):
    passage = "one\ntwo \n\nthree\nfour"
    texts = [passage, "start\n" + passage + "\nend", "one\ntwo", "two\nthree\nfour\nfive", "r\n" * 6, "q\nq\nq"] + corpus.odd_texts()
    documents = corpus.documents(spark, texts)
    cleaned = line_windows.remove_repeated_windows(documents, break_lines=False)
    assert cleaned.columns == [*documents.columns, "lines_removed"]
    assert {r.doc_id: r.text for r in cleaned.collect()} == _without_repeats(dict(enumerate(texts)))
    assert line_windows.remove_repeated_windows(documents.limit(0)).count() == 0
    assert line_windows.remove_repeated_windows(corpus.documents(spark, texts, repeat=2)).count() == 2 * len(texts)


def _pieces(text, hashes):
    """Words of each piece, with the line it stands on."""
    out = []
    for number, line in enumerate((text or "").split("\n")):
        own = line.split()
        values = [hashes[w] for w in own]
        smallest = [min(values[i : i + 8]) for i in range(len(own) - 7)]
        for i, word in enumerate(own):
            if i == 0 or values[i] in smallest[max(0, i - 7) : i + 1]:
                out.append((number, []))
            out[-1][1].append(word)
    return out


def test_texts_without_repeats_are_not_joined(spark):
    passage = "\n".join(f"line {i} of a passage" for i in range(4))
    texts = [passage, *(" ".join(corpus.words(i, 40, 10**6)) for i in range(200)), passage]
    found = line_windows.remove_repeated_windows(corpus.documents(spark, texts))
    joined, untouched = found._jdf.queryExecution().analyzed().children().mkString("|||").split("|||")
    assert ("Join" in joined) != ("Join" in untouched)
    assert {r.doc_id: r.text for r in found.collect()} == {i: t if i < 201 else "" for i, t in enumerate(texts)}


def test_passages_inside_long_lines_are_cut(spark):
    passage = " ".join(corpus.words(1, 51, 10**6))
    own = [" ".join(corpus.words(10 + i, 90, 10**6)) for i in range(6)]
    texts = [t.replace(" ", f" {passage} ", 1) for t in own[:4]] + [own[4] + "\n" + passage, passage + "\n" + own[5], own[0], "one\ntwo\nthree", "one\ntwo\nthree"]
    spelt = sorted({w for t in texts for w in t.split()})
    hashes = dict(zip(spelt, line_windows.find_pieces(pa.array(spelt), True)[0].hashes.tolist()))
    seen, want = set(), []
    for text in texts:
        pieces = _pieces(text, hashes)
        covered = set()
        for i in range(len(pieces) - 2):
            window = tuple(w for _, words in pieces[i : i + 3] for w in words)
            covered |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        want.append([w for i, (_, words) in enumerate(pieces) if i not in covered for w in words])
    documents = spark.createDataFrame([*enumerate(texts), (None, passage)], "doc_id long, text string")
    rows = line_windows.remove_repeated_windows(documents).collect()
    found = {r.doc_id: r.text for r in rows}
    assert [found[i].split() for i in range(len(texts))] == want
    assert found[0] == texts[0] and found[None] == passage
    for i in range(1, 6):
        left = set(found[i].split())
        assert set(own[i].split()) <= left
        assert len(left & set(passage.split())) < 31
    assert found[6] != texts[6] and found[8] == ""
    careful = {r.doc_id: r.text for r in line_windows.remove_repeated_windows(documents, most=0.5).collect()}
    assert careful[6] == texts[6] and careful[1] == found[1] and careful[8] == ""


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _hits(text, items):
    words, hit, ids = _WORD.findall(_lower(text)), set(), set()
    for item_id, item in items:
        own = _WORD.findall(_lower(item))
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(str(item_id))
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_benchmark_windows(spark):
    item = corpus.words(1, 30)
    items = [(1, " ".join(item)), (2, "Short É item"), (3, None), (4, "?!"), (10, " ".join(item[5:18])), (11, " ".join(corpus.words(2, 12)))]
    texts = corpus.odd_texts() + [
        "before " + ", ".join(item[3:20]).upper() + " after",
        " ".join(item[:9]),
        "a short é, item. Short é item",
        " ".join(item[:12] + ["x"] + item[:12]),
    ]
    documents = corpus.documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 40):
        found = decontamination.find_benchmark_windows(documents, benchmark, block_bytes=block_bytes)
        got = {r.doc_id: tuple(r)[1:] for r in decontamination.summary(found).collect()}
        assert got == {i: _hits(t, items) for i, t in enumerate(texts)}
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(found).collect()}
    assert cut[len(texts) - 4] == "before  after" and cut[5] == texts[5]
    assert decontamination.find_benchmark_windows(documents, benchmark.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_benchmark_windows(documents.limit(0), benchmark).count() == 0


def test_benchmark_passes_keep_every_row(spark):
    items = [(i, " ".join(corpus.words(i, 12))) for i in range(4)]
    rows = [(None, items[0][1]), (None, "no item"), (7, items[1][1] + " more"), (7, "short"), (7, "short"), (8, items[2][1] + " " + items[3][1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for keep in (None, ["doc_id"]):
        found = decontamination.find_benchmark_windows(documents, benchmark, keep=keep, block_bytes=40)
        got = [tuple(r) for r in decontamination.summary(found).collect()]
        assert sorted(got, key=str) == sorted([(i, *_hits(t, items)) for i, t in rows], key=str)


def _groups(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        size = min(n, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_linked_documents(spark):
    texts = corpus.odd_texts() + corpus.near_copies()
    documents = corpus.documents(spark, texts)
    for n, percent, task_weight in ((3, 90, 600_000), (5, 80, 3000)):
        found = set_join.link_documents(documents, words_each=n, percent=percent, task_weight=task_weight)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(texts, n, percent)
    assert set_join.link_documents(documents.limit(0)).count() == 0
    assert set_join.link_documents(corpus.documents(spark, texts[:12], repeat=2)).count() == 24


def test_common_shingles_are_counted_over_all_texts(spark):
    often, seldom = [[f"{kind}{i} of many" for i in range(60)] for kind in ("often", "seldom")]
    texts = [often[i % 60] for i in range(60 * 10)] + [seldom[i % 60] for i in range(60 * 9)]
    texts += [f"own{i} and {i}" for i in range(25_000 - len(texts))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes, counted = set_join.measure_sets(table, 3)
    common = set_join.common_shingles(counted, sizes.count())
    found = lambda own: set_join.is_common(np.concatenate(set_join._sets(pa.array(own), 3)), common).mean()
    assert sizes.count() == 25_000
    assert found(often) == 1 and found(seldom) < 0.1 and found(texts[-1000:]) < 0.1


def test_a_missing_id_unlinks_no_others(spark):
    texts = corpus.near_copies()
    rows = [(i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, (None, texts[0]), (None, "own text of no other")], "doc_id long, text string").coalesce(1)
    found = set_join.link_documents(table, words_each=5, percent=80).collect()
    groups = _groups(texts, 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == groups
    assert sorted((r.component_id for r in found if r.doc_id is None), key=str) == [groups[0][1], None]


def test_a_missing_id_keeps_no_others(spark):
    ids = spark.createDataFrame([(i,) for i in [None, *range(0, 400, 2)]], "doc_id long").coalesce(1)
    table = spark.createDataFrame([(i,) for i in [None, *range(400)]], "doc_id long").coalesce(1)
    kept = [r.doc_id for r in blocks.without_ids(table, ids).collect()]
    assert sorted(kept, key=lambda x: -1 if x is None else x) == [None, *range(1, 400, 2)]


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for percent in (50, 80, 90, 95):
        classes = set_join.size_classes(percent)
        for size in (1, 2, 5, 12, 60, 300, 1000):
            for _ in range(10):
                # As different as two linked sets can be, with the difference on either side or on both.
                apart = int(rng.integers(0, size * (100 - percent) // percent + 1))
                pool = rng.integers(1, 2**64, size + apart, dtype=np.uint64)
                most = size + apart - -(-percent * (size + apart) // 100)
                left = int(rng.integers(0, most + 1))
                sets = [np.sort(pool[left:]), np.sort(pool[: len(pool) - most + left])]
                shared = len(np.intersect1d(*sets))
                assert 100 * shared >= percent * len(pool)
                bounds = np.cumsum([0, *map(len, sets)])
                keys, owners = set_join.signatures(np.concatenate(sets), bounds, percent, classes)
                assert len(np.intersect1d(keys[owners == 0], keys[owners == 1]))


def test_what_is_exchanged_about_sets_is_small():
    keys = np.random.default_rng(4).integers(0, 2**40, 1000, dtype=np.uint64)
    places = np.repeat(np.arange(10), 100)
    payload = set_join._pack_pairs(keys, places, np.arange(10) * 7)
    assert len(payload) < 5.2 * len(keys)
    found, sets = set_join._unpack_pairs(memoryview(payload))
    assert np.array_equal(found, keys) and np.array_equal(sets, places * 7)
    packed = set_join._pack_elements(keys << np.uint64(16))
    assert len(packed) == 6 * len(keys) and np.array_equal(set_join._unpack_elements(packed), keys << np.uint64(16))
