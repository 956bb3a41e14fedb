"""Pair encoding: segments, markers and longest-first truncation."""

from __future__ import annotations

from pyspark.sql import functions as F

from paireval.operators.tokenise import CLS_ID, SEP_ID, tokenise_pairs, truncated_lengths


def longest_first(la, lb, budget):
    while la + lb > budget:
        if la > lb:
            la -= 1
        else:
            lb -= 1
    return la, lb


def test_truncation_matches_step_by_step_trimming(spark):
    lengths = [(la, lb) for la in range(0, 25) for lb in range(0, 25)]
    df = spark.createDataFrame(lengths, "la int, lb int")
    for budget in (1, 4, 5, 10, 17, 30):
        a, b = truncated_lengths(F.col("la"), F.col("lb"), budget)
        for r in df.select("la", "lb", a.alias("a"), b.alias("b")).collect():
            assert (r.a, r.b) == longest_first(r.la, r.lb, budget), (r.la, r.lb, budget)


def test_encoding_layout(spark):
    # Made-up pair texts for the test.
    pairs = spark.createDataFrame(
        [(1, "a b c d e f g h", "x y"), (2, "one", "two three")], "pair_id bigint, premise string, hypothesis string"
    )
    rows = {r.pair_id: r for r in tokenise_pairs(pairs, max_length=8).collect()}
    r = rows[1]
    assert len(r.input_ids) == 8
    assert r.input_ids[0] == CLS_ID and r.input_ids[4] == SEP_ID and r.input_ids[-1] == SEP_ID
    assert r.token_type_ids == [0] * 5 + [1] * 3
    assert r.attention_mask == [1] * 8
    short = rows[2]
    assert len(short.input_ids) == 6 and short.token_type_ids == [0, 0, 0, 1, 1, 1]
