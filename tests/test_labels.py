"""Label canonicalisation and exact label maps."""

from __future__ import annotations

from pyspark.sql import functions as F

from paireval.functions.labels import canonical_label, is_valid_label, label_name, mapped_label


def test_canonical_label_accepts_aliases_and_whole_numbers(spark):
    raw = [" E ", "Neither", "2.0", "2", "contradictory", "ENTAILMENT", "n", "1e0", "\tc\n"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.l for r in df.select(canonical_label(F.col("raw")).alias("l")).collect()]
    assert got == [0, 1, 2, 2, 2, 0, 1, 1, 2]


def test_canonical_label_rejects_everything_else(spark):
    raw = ["-1", "3", "1.7", None, "maybe", "", "unsure", "e/n", "2d", "NaN"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.l for r in df.select(canonical_label(F.col("raw")).alias("l")).collect()]
    assert got == [None] * len(raw)


def test_label_map_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("neutral",), ("Neutral",), (" entailment",), (None,)], "raw string")
    got = [r.l for r in df.select(mapped_label(F.col("raw")).alias("l")).collect()]
    assert got == [1, None, None, None]


def test_valid_label_range_and_names(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (-1,), (None,)], "label bigint")
    rows = df.select(is_valid_label(F.col("label")).alias("v"), label_name(F.col("label")).alias("n")).collect()
    assert [r.v for r in rows] == [True, True, False, False, False]
    assert [r.n for r in rows] == ["entailment", "contradiction", None, None, None]
