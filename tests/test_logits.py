"""Argmax, softmax and log loss over logits arrays."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paireval.functions.logits import argmax, gold_loss, softmax


def test_argmax_takes_the_first_of_tied_maxima(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([5.0, 5.0, 5.0],), ([0.0, -1.0, 2.0],)], "l array<double>")
    assert [r.a for r in df.select(argmax(F.col("l")).alias("a")).collect()] == [1, 0, 2]


def test_softmax_is_stable_and_sums_to_one(spark):
    df = spark.createDataFrame([([1000.0, 1001.0, 1002.0],), ([-5.0, 0.0, 7.5],)], "l array<double>")
    rows = df.select(softmax(F.col("l"), 3).alias("p"), argmax(F.col("l")).alias("a")).collect()
    assert [round(x, 4) for x in rows[0].p] == [0.09, 0.2447, 0.6652]
    for r in rows:
        assert math.isclose(sum(r.p), 1.0, rel_tol=1e-12)
        assert max(range(3), key=lambda i: r.p[i]) == r.a


def test_gold_loss_is_cross_entropy(spark):
    df = spark.createDataFrame([([1000.0, 1001.0, 1002.0], 0)], "l array<double>, g int")
    loss = df.select(gold_loss(F.col("l"), F.col("g"), 3).alias("x")).collect()[0].x
    expected = -math.log(math.exp(-2) / (math.exp(-2) + math.exp(-1) + 1))
    assert math.isclose(loss, expected, rel_tol=1e-12)
