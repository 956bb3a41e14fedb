"""Model inputs for a pair: premise as segment A, hypothesis as segment B.

Words are split on white space and punctuation and mapped to ids by hashing
into `vocab_size` buckets after the special ids. The pair is truncated to at
most `max_length` ids including the three special ones, always trimming the
longer segment first (the hypothesis on a tie), and is not padded: the result
is `[CLS] A [SEP] B [SEP]` with token_type_ids 0 for the first segment and its
markers, 1 for the second, and an attention mask of ones. Everything is
expressed with built-in array functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.operators.classifier import tokens

# Special ids: padding, start of sequence, separator, then hashed words.
PAD_ID, CLS_ID, SEP_ID = 0, 1, 2
FIRST_WORD_ID = 3


def _ids(words: Column, vocab_size: int) -> Column:
    return F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab_size)) + FIRST_WORD_ID).cast("int"))


def truncated_lengths(la: Column, lb: Column, budget: int) -> tuple[Column, Column]:
    """Lengths kept of two segments under longest-first truncation to `budget`."""
    excess = la + lb - budget
    half_up, half_down = F.lit((budget + 1) // 2), F.lit(budget // 2)
    keep_a = (
        F.when(excess <= 0, la)
        .when(la - excess >= lb, la - excess)
        .when((la < lb) & (lb - excess >= la), la)
        .otherwise(half_up)
    )
    keep_b = (
        F.when(excess <= 0, lb)
        .when(la - excess >= lb, lb)
        .when((la < lb) & (lb - excess >= la), lb - excess)
        .otherwise(half_down)
    )
    return keep_a, keep_b


def tokenise_pairs(pairs: DataFrame, max_length: int = 128, vocab_size: int = 1 << 18) -> DataFrame:
    """pair_id, input_ids, token_type_ids and attention_mask of every pair row."""
    staged = pairs.select(
        "pair_id", _ids(tokens(F.col("premise")), vocab_size).alias("_a"), _ids(tokens(F.col("hypothesis")), vocab_size).alias("_b")
    )
    keep_a, keep_b = truncated_lengths(F.size("_a"), F.size("_b"), max_length - 3)
    staged = staged.select("pair_id", F.slice("_a", 1, keep_a).alias("_a"), F.slice("_b", 1, keep_b).alias("_b"))
    input_ids = F.concat(F.array(F.lit(CLS_ID)), F.col("_a"), F.array(F.lit(SEP_ID)), F.col("_b"), F.array(F.lit(SEP_ID)))
    type_ids = F.concat(F.array_repeat(F.lit(0), F.size("_a") + 2), F.array_repeat(F.lit(1), F.size("_b") + 1))
    mask = F.array_repeat(F.lit(1), F.size("_a") + F.size("_b") + 3)
    return staged.select(
        "pair_id", input_ids.alias("input_ids"), type_ids.alias("token_type_ids"), mask.alias("attention_mask")
    )
