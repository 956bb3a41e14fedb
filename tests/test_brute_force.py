"""Jobs that need annotation files parsed agree with plain-Python versions."""

from __future__ import annotations

import pytest

import brute_force as bf
from conftest import data_dir
from paireval import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_annotation_files(spark, folder, out_dir):
    got = {r.record_id: (r.file_id, r.dataset_id, r.premise, r.hypothesis, r.label) for r in jobs.ingest_annotation_files(spark, data_dir(folder), out_dir=out_dir).collect()}
    assert got == bf.native_records(data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_accuracy_and_confusion(spark, folder):
    root = data_dir(folder)
    want = bf.accuracy(root)
    got = {(r.run_id, r.step, r.split): (r.n_examples, r.accuracy) for r in jobs.accuracy(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and bf.isclose(got[k][1], want[k][1])
    cells = {(r.run_id, r.step, r.split, r.gold, r.pred): r.n for r in jobs.confusion_matrix(spark, root).collect()}
    assert cells == bf.confusion(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_overlap_with_native(spark, folder):
    got = {(r.dataset_id, r.split_a, r.split_b): r.overlap for r in jobs.split_overlap(spark, data_dir(folder)).collect()}
    assert got == bf.split_overlap(data_dir(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_native_split_profile(spark, folder):
    want = bf.native_profile(data_dir(folder))
    for r in jobs.native_split_profile(spark, data_dir(folder)).collect():
        rows, n0, n1, n2, mean, passed = want.pop(r.dataset_id)
        assert (r.rows, r.n_entailment, r.n_neutral, r.n_contradiction, r.passed) == (rows, n0, n1, n2, passed)
        assert bf.isclose(r.mean_ratio, mean)
    assert not want


@pytest.mark.parametrize("folder", FOLDERS)
def test_domain_gap_and_short_form(spark, folder, out_dir):
    root = data_dir(folder)
    acc = bf.accuracy(root)
    latest = {}
    for (run, step, split), (n, a) in acc.items():
        if (run, split) not in latest or step > latest[(run, split)][0]:
            latest[(run, split)] = (step, a)
    for r in jobs.domain_gap(spark, root).collect():
        test = latest[(r.run_id, "test")][1]
        native = latest.get((r.run_id, "native"), (None, None))[1]
        assert bf.isclose(r.test_accuracy, test) and bf.isclose(r.native_accuracy, native)
        assert bf.isclose(r.gap, None if native is None else test - native)
    short = {r.run_id: r for r in jobs.predict_test_and_native(spark, root, out_dir=out_dir).collect()}
    for run, r in short.items():
        tests = [(n, a) for (rr, _, s), (n, a) in acc.items() if rr == run and s == "test"]
        if tests:
            n = sum(x for x, _ in tests)
            assert r.n_test == n
            assert bf.isclose(r.test_accuracy, sum(x * a for x, a in tests) / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_calibration_error(spark, folder):
    import math

    root = data_dir(folder)
    gold_pairs = {r["pair_id"]: r["label"] for r in bf.table(root, "pairs") if r["label"] in (0, 1, 2)}
    gold_native = {rid: v[4] for rid, v in bf.native_records(root).items()}
    seen = {(r["run_id"], r["step"], r["split"], r["example_id"]): r["logits"] for r in bf.table(root, "predictions")}
    bins = {}
    for (run, step, split, ex), logits in seen.items():
        gold = (gold_native if split == "native" else gold_pairs).get(ex)
        if gold is None:
            continue
        top = max(logits)
        exps = [math.exp(x - top) for x in logits]
        conf = max(e / sum(exps) for e in exps)
        b = max(math.ceil(conf * 10) - 1, 0)
        cell = bins.setdefault((run, step, split), {}).setdefault(b, [0, 0, 0.0])
        cell[0] += 1
        cell[1] += int(bf.argmax(logits) == gold)
        cell[2] += conf
    got = {(r.run_id, r.step, r.split): r for r in jobs.calibration_error(spark, root).collect()}
    assert got.keys() == bins.keys()
    for g, cells in bins.items():
        n = sum(c[0] for c in cells.values())
        ece = sum(abs(c[1] / c[0] - c[2] / c[0]) * c[0] for c in cells.values()) / n
        assert got[g].n_examples == n
        assert bf.isclose(got[g].ece, ece)
        assert 0.0 <= got[g].max_gap <= 1.0


@pytest.mark.parametrize("folder", FOLDERS)
def test_scorecard_and_leaderboard(spark, folder, out_dir):
    root = data_dir(folder)
    runs = {r["run_id"]: r for r in bf.table(root, "runs")}
    datasets = {d["dataset_id"]: d for d in bf.table(root, "datasets")}
    sizes = {}
    for p in bf.table(root, "pairs"):
        key = (p["dataset_id"], p["split"])
        sizes[key] = sizes.get(key, 0) + 1
    expected = {(e["dataset_id"], e["split"]): e["expected_rows"] for e in bf.table(root, "expected_sizes")}
    acc = bf.accuracy(root)
    best = {}
    latest_entry = {}
    for e in bf.table(root, "eval_log"):
        if e["eval_accuracy"] is None:
            continue
        k = (e["run_id"], e["step"])
        if k not in latest_entry or e["logged_at"] > latest_entry[k]["logged_at"]:
            latest_entry[k] = e
    for (run, step), e in latest_entry.items():
        cand = (e["eval_accuracy"], -step, e["epoch"])
        if run not in best or cand > best[run]:
            best[run] = cand
    card = {r.run_id: r for r in jobs.final_report(spark, root, out_dir=out_dir).collect()}
    assert set(card) == set(runs)
    for run, r in card.items():
        d = runs[run]["dataset_id"]
        assert (r.train_rows, r.validation_rows, r.test_rows) == tuple(sizes.get((d, s), expected.get((d, s))) for s in ("train", "validation", "test"))
        tests = [(n, a) for (rr, _, s), (n, a) in acc.items() if rr == run and s == "test"]
        test_acc = sum(n * a for n, a in tests) / sum(n for n, _ in tests) if tests else None
        assert bf.isclose(r.test_accuracy, test_acc)
        target = datasets[d]["published_accuracy"]
        assert bf.isclose(r.target, target)
        if test_acc is not None and target is not None:
            assert bf.isclose(r.difference, test_acc - target)
            assert r.within_tolerance == (abs(round(test_acc - target, 9)) <= datasets[d]["tolerance_points"])
        if run in best:
            assert bf.isclose(r.best_validation_accuracy, best[run][0] * 100)
            assert bf.isclose(r.selected_epoch, best[run][2])
        else:
            assert r.best_validation_accuracy is None
    board = jobs.run_leaderboard(spark, root).collect()
    by_dataset = {}
    for r in board:
        by_dataset.setdefault(r.dataset_id, []).append(r)
    for rows in by_dataset.values():
        ordered = sorted(rows, key=lambda r: (-r.test_accuracy, r.run_id))
        assert [r.rank for r in ordered] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_probe_overlap_and_verdict(spark, folder):
    root = data_dir(folder)
    native = bf.native_records(root)
    by_split = {}
    for p in bf.table(root, "pairs"):
        prem, hyp = bf.canonical(p["premise"]), bf.canonical(p["hypothesis"])
        entry = by_split.setdefault((p["dataset_id"], p["split"]), (set(), set()))
        if prem is not None:
            entry[0].add(prem)
            if hyp is not None:
                entry[1].add((prem, hyp))
    want = {}
    totals = {}
    for _, (_, d, prem, hyp, _) in native.items():
        totals[d] = totals.get(d, 0) + 1
    for d in totals:
        for s in ("train", "validation", "test"):
            premises, pairs = by_split.get((d, s), (set(), set()))
            records = [v for v in native.values() if v[1] == d]
            want[(d, s, "premise")] = (sum(v[2] in premises for v in records), totals[d])
            want[(d, s, "pair")] = (sum((v[2], v[3]) in pairs for v in records), totals[d])
    got = {(r.dataset_id, r.split, r.match): (r.native_rows, r.total_native) for r in jobs.probe_overlap(spark, root).collect()}
    assert got == want

    overlap = bf.split_overlap(root)
    verdicts = {r.dataset_id: (list(r.contaminated), r.verdict) for r in jobs.contamination_verdict(spark, root).collect()}
    for d, (names, verdict) in verdicts.items():
        expected = sorted(f"{a}__vs__{b}" for (dd, a, b), n in overlap.items() if dd == d and a == "train" and n > 0)
        assert names == expected
        assert verdict == ("FAIL" if expected else "PASS")


def test_approximate_counts_and_median(spark):
    root = data_dir("sf0.1")
    exact = {(r.dataset_id, r.split): r.unique_pairs for r in jobs.unique_pairs(spark, root).collect()}
    approx = {(r.dataset_id, r.split): r.approx_unique_pairs for r in jobs.approx_unique_pairs(spark, root).collect()}
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact]
    assert sum(within) >= 0.95 * len(within)

    ranges = {d["dataset_id"]: (d["script_lo"], d["script_hi"]) for d in bf.table(root, "datasets")}
    pooled = {}
    for p in bf.table(root, "pairs"):
        lo, hi = ranges[p["dataset_id"]]
        for t in (p["premise"], p["hypothesis"]):
            c = bf.canonical(t)
            pooled.setdefault((p["dataset_id"], p["split"]), []).append(0.0 if c is None else bf.letter_ratio(c, lo, hi))
    for r in jobs.script_profile_full(spark, root).collect():
        ratios = sorted(pooled[(r.dataset_id, r.split)])
        n = len(ratios)
        assert r.texts == n
        assert bf.isclose(r.mean_ratio, sum(ratios) / n)
        assert bf.isclose(r.min_ratio, ratios[0])
        assert bf.isclose(r.pct_texts_above, 100.0 * sum(x > 0.9 for x in ratios) / n)
        below = sum(x < r.median_ratio for x in ratios)
        at_most = sum(x <= r.median_ratio for x in ratios)
        assert below <= n / 2 + 0.01 * n and at_most >= n / 2 - 0.01 * n
