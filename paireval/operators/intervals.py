"""Intervals of scores, by drawing examples again with replacement.

Accuracy and macro F1 depend only on how many examples fall into each cell of the confusion matrix. Drawing n
examples with replacement therefore is one multinomial draw of its cells, so that no example is
read for the repetitions, and a run costs the same whatever its number of examples.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.functions.labels import LABEL_NAMES
from paireval.operators.compare import NATIVE, TEST

DRAWS = 20_000
_K = len(LABEL_NAMES)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def macro_f1(cells: np.ndarray) -> np.ndarray:
    """Macro F1 of confusion matrices [..., gold, predicted], over the classes that occur in either."""
    both = cells.sum(axis=-1) + cells.sum(axis=-2)
    right = np.diagonal(cells, axis1=-2, axis2=-1)
    return (2 * right / np.maximum(both, 1)).sum(axis=-1) / np.maximum((both > 0).sum(axis=-1), 1)


def accuracy_points(cells: np.ndarray) -> np.ndarray:
    return 100 * np.trace(cells, axis1=-2, axis2=-1) / cells.sum(axis=(-2, -1))


def score_intervals(counts: DataFrame, draws: int = DRAWS) -> DataFrame:
    """(run_id, metric, value, low, high): 95 % intervals from confusion counts per run_id and split.

    Metrics are test_macro_f1, native_macro_f1 and gap, test minus native accuracy in points; one that
    needs a set without examples has no row. Draws depend on the run alone.
    """
    cells = F.array(*[F.col(f"c{i}_{j}") for i in range(_K) for j in range(_K)])
    both = counts.groupBy("run_id").agg(*[F.max(F.when(F.col("split") == s, cells)).alias(s) for s in (TEST, NATIVE)])

    def run(batches):
        for batch in batches:
            rows = []
            for run_id, *sets in zip(*(batch.column(c).to_pylist() for c in ("run_id", TEST, NATIVE))):
                rng = np.random.default_rng(run_id % 2**63)
                found = [None if s is None else np.array(s, np.int64).reshape(_K, _K) for s in sets]
                drawn = [None if s is None else rng.multinomial(s.sum(), s.ravel() / s.sum(), draws).reshape(-1, _K, _K) for s in found]
                metrics = {f"{name}_macro_f1": (macro_f1(s), macro_f1(d)) for name, s, d in zip((TEST, NATIVE), found, drawn) if s is not None}
                if all(s is not None for s in found):
                    gap = lambda x: accuracy_points(x[0]) - accuracy_points(x[1])
                    metrics["gap"] = gap(found), gap(drawn)
                rows += [(run_id, name, float(value), *np.percentile(d, [2.5, 97.5]).tolist()) for name, (value, d) in metrics.items()]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["run_id", "metric", "value", "low", "high"])

    return both.mapInArrow(run, "run_id long, metric string, value double, low double, high double")
