"""Laws of the metrics on random scored rows, and independence from partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows
from paireval.operators import metrics

rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.sampled_from(["test", "native"]),
        st.integers(0, 2),
        st.lists(st.floats(-5, 5, allow_nan=False), min_size=3, max_size=3),
    ),
    min_size=1,
    max_size=60,
)


def _scored(spark, rows, partitions):
    data = [(run, 1, split, gold, logits.index(max(logits)), logits) for run, split, gold, logits in rows]
    df = spark.createDataFrame(data, "run_id bigint, step bigint, split string, gold int, pred int, logits array<double>")
    return df.repartition(partitions)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 7))
def test_metric_laws_and_partition_independence(spark, rows, partitions):
    counts = metrics.class_counts(_scored(spark, rows, partitions))
    one = metrics.class_counts(_scored(spark, rows, 1))
    assert_same_rows(counts, one.toPandas())

    acc = {(r.run_id, r.split): r for r in metrics.accuracy(counts).collect()}
    cells = metrics.confusion_matrix(counts).collect()
    for key, a in acc.items():
        group = [c.n for c in cells if (c.run_id, c.split) == key]
        assert len(group) == 9 and sum(group) == a.n_examples
    for r in metrics.averaged_metrics(counts).collect():
        assert 0.0 <= r.f1 <= 1.0
        if r.average == "weighted":
            assert math.isclose(r.recall * 100, acc[(r.run_id, r.split)].accuracy, rel_tol=1e-9, abs_tol=1e-9)
    for r in metrics.prediction_distribution(counts).collect():
        assert r.n_gold >= 0 and r.n_pred >= 0
