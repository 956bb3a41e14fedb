"""Canonical text, script share and pair identity."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paireval.functions.text import normalise_text, nfc_python, pair_key, script_ratio, strip


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


def test_nfc_composes_and_splits_odia(spark):
    assert _one(spark, normalise_text(F.col("t")), "ୋ") == "ୋ"
    assert _one(spark, normalise_text(F.col("t")), "ୌ") == "ୌ"
    assert _one(spark, normalise_text(F.col("t")), "ଡ଼") == "ଡ଼"


def test_whitespace_runs_collapse_and_ends_trim(spark):
    assert _one(spark, normalise_text(F.col("t")), "\ta \u001fb\n") == "a b"
    assert _one(spark, normalise_text(F.col("t")), "  x  \r\n y ") == "x y"


def test_null_stays_null_and_blank_becomes_empty(spark):
    assert _one(spark, normalise_text(F.col("t")), None) is None
    assert _one(spark, normalise_text(F.col("t")), " \t　 ") == ""


def test_strip_removes_unicode_space_only_at_ends(spark):
    assert _one(spark, strip(F.col("t")), "  E \t") == "E"
    assert _one(spark, strip(F.col("t")), " a b ") == "a b"


def _python_canonical(text):
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).split())


texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab \t\n \u001cୋୗଡ଼କ୍́e　")), max_size=12),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    once = normalise_text(F.col("t"))
    rows = df.select(once.alias("a"), normalise_text(once).alias("b"), normalise_text(F.col("t"), nfc_python).alias("c")).collect()
    for value, row in zip(values, rows):
        assert row.a == _python_canonical(value)
        assert row.b == row.a
        assert row.c == row.a


def test_script_ratio_counts_letters_only(spark):
    df = spark.createDataFrame(
        [("କିa1", 0x0B00, 0x0B7F), ("123 !", 0x0B00, 0x0B7F), (None, 0x0B00, 0x0B7F), ("abc", 65, 122)],
        "t string, lo int, hi int",
    )
    got = [r.r for r in df.select(script_ratio(F.col("t"), F.col("lo"), F.col("hi")).alias("r")).collect()]
    assert got == [0.5, 0.0, None, 1.0]


def test_pair_key_keeps_boundaries_and_order(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("c", "ab"), ("ab", "c"), (None, "c")], "p string, h string")
    keys = [r.k for r in df.select(pair_key(F.col("p"), F.col("h")).alias("k")).collect()]
    assert keys[0] == keys[3]
    assert len({keys[0], keys[1], keys[2]}) == 3
    assert keys[4] is None
