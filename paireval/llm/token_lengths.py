"""Exact histogram of encoded lengths, and what every context limit would keep.

Documents are aggregated by their number of tokens. Sums over all longer
lengths then answer, for any limit, how many documents fit, how many tokens stay
when longer ones are cut, and every quantile, without another pass over texts.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paireval.llm.frames import annotate, sums, text_bytes

# How the byte-level vocabularies of this kind cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Matching that pattern needs memory for every character of a run of white space, so very long runs are
# encoded apart. The pattern makes such a run one piece, without its last character if a word follows.
LONG_GAP = 100_000
_GAPS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{%d,}" % LONG_GAP)

# Bytes that white space ends with. Those from 128 on also end other characters, unless one of `_BEFORE_LAST` precedes.
_WHITE_ENDS = np.isin(np.arange(256), [*range(9, 14), 32, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_BEFORE_LAST = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
_LONG_WORD = 1000
_BYTES_AT_ONCE = 2 << 20


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at their starts, and where a space or line end follows a word.

    No match of the pattern goes on from a word into the white space behind it.
    """
    at = np.flatnonzero((data == 32) | (data == 10))
    at = at[at > 0]
    last = data[at - 1]
    white = _WHITE_ENDS[last] & ((last < 128) | _BEFORE_LAST[data[np.maximum(at - 2, 0)]])
    cut = np.zeros(len(data), bool)
    cut[at[~white]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def encoded_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `n_tokens`, the length of each whole text in tokens; 0 for null and empty texts.

    `vocabulary` is a file of base64 tokens with their ranks, one per line, read
    by the driver and sent to the tasks (under 1 MB for 50,000 tokens). Of the words
    in some hundred texts, equal ones are encoded once.
    """
    with open(vocabulary, "rb") as lines:
        content = documents.sparkSession.sparkContext.broadcast(lines.read())
    encoders: dict = {}

    def encoder(pattern: str = SPLIT_PATTERN) -> tuple:
        """What encodes texts, and the size of each token in bytes."""
        if pattern not in encoders:
            import tiktoken

            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.value.splitlines())}
            sizes = np.zeros(max(ranks.values()) + 1, np.int64)
            sizes[list(ranks.values())] = [len(token) for token in ranks]
            encoders[pattern] = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), sizes
        return encoders[pattern]

    def encoded(text: str, pattern: str = SPLIT_PATTERN) -> int:
        return len(encoder(pattern)[0].encode_ordinary(text))

    def length(text: str) -> int:
        total = at = 0
        for gap in _GAPS.finditer(text) if len(text) >= LONG_GAP else ():
            end = gap.end() - (gap.end() < len(text))
            total += encoded(text[at : gap.start()]) + encoded(text[gap.start() : end], "(?s).+")
            at = end
        return total + encoded(text[at:])

    def count(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch.column("text"))
        starts = _word_starts(data, offsets)
        bounds = np.append(starts, len(data))
        first = np.searchsorted(starts, offsets)
        lengths = np.zeros(len(starts), np.int64)
        # The first word of a text may lack white space before it, the last one may have some behind it.
        alone = np.diff(bounds) > _LONG_WORD
        full = np.diff(first) > 0
        alone[first[:-1][full]] = alone[first[1:][full] - 1] = True
        for i in np.flatnonzero(alone).tolist():
            lengths[i] = length(data[bounds[i] : bounds[i + 1]].tobytes().decode())
        if not alone.all():
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
            words = words.filter(pa.array(~alone)).dictionary_encode()
            joined, ends = text_bytes(words.dictionary)
            encoding, sizes = encoder()
            tokens = np.append(0, np.cumsum(sizes[encoding.encode_to_numpy(joined.tobytes().decode())]))
            own = np.diff(np.searchsorted(tokens, ends))
            lengths[~alone] = own[np.array(words.indices)]
        return {"n_tokens": sums(lengths, first)}

    return annotate(documents, count, {"n_tokens": pa.int64()}, at_once=_BYTES_AT_ONCE)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with sums over all longer documents.

    n_tokens, documents: the length and how many documents have it.
    longer_documents, longer_tokens: documents beyond it and their tokens.
    kept_tokens, cut_tokens: tokens that stay and go when every document is cut to it.
    quantile: share of documents no longer than it.

    The table has as many rows as there are different lengths, whatever the
    number of documents, so ordering it as a whole is cheap. Empty input gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("documents")
    sums = counts.select(
        "n_tokens",
        "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("longer_documents"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("longer_tokens"),
        F.sum("documents").over(everything).alias("all_documents"),
        F.sum(tokens).over(everything).alias("all_tokens"),
    )
    cut = F.col("longer_tokens") - F.col("n_tokens") * F.col("longer_documents")
    return sums.select(
        "n_tokens",
        "documents",
        "longer_documents",
        "longer_tokens",
        (F.col("all_tokens") - cut).alias("kept_tokens"),
        cut.alias("cut_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """The same answers for limits that no document has as its length: one row per limit, none for an empty histogram."""
    beyond = F.col("n_tokens") > F.col("context_limit")
    return (
        histogram.withColumn("context_limit", F.explode(F.array(*[F.lit(int(x)).cast("long") for x in sorted(set(limits))])))
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(beyond, F.col("documents")).otherwise(0)).alias("longer_documents"),
            F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("kept_tokens"),
            F.sum(F.greatest(F.col("n_tokens") - F.col("context_limit"), F.lit(0)) * F.col("documents")).alias("cut_tokens"),
        )
    )
