"""Validation trajectory, checkpoint choice and early stopping on small logs."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd

from paireval.operators import training_log
from paireval.sources.tables import SCHEMAS

T0 = datetime(2026, 5, 1)


def log_rows(spark, entries):
    """entries: (run_id, step, accuracy or None, weights_kept, minutes after T0)."""
    rows = []
    for run_id, step, acc, kept, minute in entries:
        training = acc is None
        rows.append(
            (run_id, step, step / 100.0, 0.5 if training else None, 1e-5 if training else None, acc,
             None if training else acc, None if training else 0.7, kept, T0 + timedelta(minutes=minute))
        )
    return spark.createDataFrame(rows, SCHEMAS["eval_log"])


def test_best_overall_and_among_kept_weights(spark):
    accs = [(6135, 0.7261, None), (12270, 0.7337, None), (18405, 0.7470, True), (24540, 0.7594, False), (30675, 0.7679, False)]
    log = log_rows(spark, [(1, s, a, k, i) for i, (s, a, k) in enumerate(accs)] + [(1, 100, None, None, 0)])
    row = training_log.best_checkpoint(log).collect()[0]
    assert (row.best_step, row.best_accuracy, row.kept_step, row.kept_accuracy) == (30675, 0.7679, 18405, 0.747)


def test_latest_entry_wins_and_repeats_count_once(spark):
    log = log_rows(
        spark,
        [(1, 500, 0.60, True, 10), (1, 500, 0.60, True, 10), (1, 500, 0.65, True, 30), (1, 1000, 0.70, None, 20),
         (1, 250, None, None, 5)],
    )
    curve = {r.step: r.eval_accuracy for r in training_log.validation_curve(log).collect()}
    assert curve == {500: 0.65, 1000: 0.70}
    summary = training_log.train_run_summary(log).collect()[0]
    assert (summary.n_evaluations, summary.best_step, summary.last_step) == (2, 1000, 1000)


def test_ties_pick_the_earliest_step(spark):
    log = log_rows(spark, [(1, 300, 0.8, True, 3), (1, 100, 0.8, True, 1), (1, 200, 0.7, True, 2)])
    row = training_log.best_checkpoint(log).collect()[0]
    assert row.best_step == 100


def test_early_stop_example_with_patience_two(spark):
    accs = [0.70, 0.80, 0.80, 0.79, 0.90]
    log = log_rows(spark, [(7, (i + 1) * 100, a, True, i) for i, a in enumerate(accs)])
    runs = spark.createDataFrame([(7, 2)], "run_id bigint, patience bigint")
    row = training_log.early_stop_from_evaluations(training_log.evaluations(log).join(runs, "run_id")).collect()[0]
    assert (row.stop_step, row.best_step, row.best_accuracy) == (400, 200, 0.80)


def test_never_triggered_and_arrival_order_do_not_matter(spark):
    accs = [0.5, 0.6, 0.55, 0.7, 0.65, 0.8]
    shuffled = [5, 0, 3, 1, 4, 2]
    log = log_rows(spark, [(3, (i + 1) * 10, accs[i], True, j) for j, i in enumerate(shuffled)])
    runs = spark.createDataFrame([(3, 2)], "run_id bigint, patience bigint")
    row = training_log.early_stop_point(log, runs).collect()[0]
    assert (row.stop_step, row.best_step, row.best_accuracy) == (None, 60, 0.8)


def brute_force_stop(accs, patience):
    best, best_i, stale = None, None, 0
    for i, a in enumerate(accs):
        if best is None or a > best:
            best, best_i, stale = a, i, 0
        else:
            stale += 1
            if stale == patience:
                return i, best_i
    return None, best_i


def test_spark_early_stop_agrees_with_brute_force(spark):
    import random

    rng = random.Random(11)
    entries, runs, expected = [], [], {}
    for run_id in range(30):
        accs = [round(rng.random(), 1) for _ in range(rng.randint(1, 10))]
        patience = rng.choice([1, 2, 3])
        runs.append((run_id, patience))
        for i, a in enumerate(accs):
            entries.append((run_id, (i + 1) * 10, a, True, i))
        stop_i, best_i = brute_force_stop(accs, patience)
        expected[run_id] = (None if stop_i is None else (stop_i + 1) * 10, (best_i + 1) * 10)
    result = training_log.early_stop_point(log_rows(spark, entries), spark.createDataFrame(runs, "run_id bigint, patience bigint"))
    got = {r.run_id: (r.stop_step, r.best_step) for r in result.collect()}
    assert got == expected
