"""Best-fit packing of documents into training sequences, under conflicts.

Documents go, longest first, into the fullest sequence that still has room and
holds neither their source nor a copy of them. An array keeps the room that each
sequence has left, so that one comparison finds all that are large enough. A list for
each source and cluster tells which of them already hold it.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paireval.llm import set_join, token_lengths
from paireval.llm.frames import stored

CAPACITY = 8192
DOCUMENTS_PER_GROUP = 4096

_RESULT = "doc_id long, start long, length long, sequence_id long, position long"


def best_fit(documents: list[tuple], capacity: int) -> list[tuple]:
    """Places of documents (doc_id, length, source, cluster): (doc_id, start, length, sequence, position).

    A document longer than `capacity` fills whole sequences, and its rest is
    packed like a document of its own. Null sources and clusters never conflict.
    """
    placed: list[tuple] = []
    count = 0
    rests = []
    for doc_id, length, source, cluster in documents:
        whole = length // capacity * capacity
        for start in range(0, whole, capacity):
            placed.append((doc_id, start, capacity, count, 0))
            count += 1
        if length > whole:
            rests.append((length - whole, doc_id, whole, source, cluster))
        elif not length:
            placed.append((doc_id, 0, 0, None, None))
    rests.sort(key=lambda x: (-x[0], x[1] is None, x[1] or 0, x[2]))
    # Room left in each open sequence, then the step that left it: of equal rooms the oldest is taken.
    state = np.zeros(len(rests), np.int64)
    holding: dict = {}
    opened = 0
    for step, (length, doc_id, start, source, cluster) in enumerate(rests):
        kinds = [x for x in (("source", source), ("cluster", cluster)) if x[1] is not None]
        fits = state[:opened] >= length << 32
        for kind in kinds:
            if kind in holding:
                fits[np.frombuffer(holding[kind], np.int64)] = False
        fitting = np.flatnonzero(fits)
        if len(fitting):
            best = int(fitting[state[fitting].argmin()])
            room = int(state[best]) >> 32
        else:
            best, room = opened, capacity
            opened += 1
        placed.append((doc_id, start, length, count + best, capacity - room))
        state[best] = (room - length << 32) + step
        for kind in kinds:
            holding.setdefault(kind, array("q")).append(best)
    return placed


def pack(lengths: DataFrame, capacity: int = CAPACITY, group_rows: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """Packs rows (doc_id, length, source, cluster) into sequences of at most `capacity`.

    Returns one row per piece of a document: doc_id, where the piece starts in it,
    its length, sequence_id and the position in that sequence. Documents without
    content (length null or 0) get one row without a sequence; repeated rows are packed each.

    Documents are dealt at random to groups of about `group_rows`, which are
    packed apart. That bounds each task, spreads a frequent source evenly and costs a
    fraction of a sequence per group.
    """
    groups = lengths.count() // group_rows + 1

    def run(table: pa.Table) -> pa.Table:
        group = table.column("_group")[0].as_py()
        rows = zip(*(table.column(c).to_pylist() for c in ("doc_id", "length", "source", "cluster")))
        places = best_fit([(d, n or 0, s, c) for d, n, s, c in rows], capacity)
        columns = [pa.array(x, pa.int64()) for x in zip(*places)]
        columns[3] = pa.array([None if x is None else (group << 32) + x for x in columns[3].to_pylist()], pa.int64())
        return pa.Table.from_arrays(columns, names=["doc_id", "start", "length", "sequence_id", "position"])

    # Rows without a doc_id, and those that repeat one, spread by what else tells them apart.
    unlike = F.xxhash64("doc_id", "length", "source", "cluster", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    rows = lengths.select(
        F.col("doc_id").cast("long"),
        F.col("length").cast("long"),
        "source",
        "cluster",
        F.pmod(unlike, F.lit(groups)).alias("_group"),
    )
    return rows.groupBy("_group").applyInArrow(run, _RESULT)


def _copy_number() -> Column:
    """A number that texts share if they are equal but for case and white space at their ends."""
    return F.xxhash64(F.lower(F.trim(F.coalesce("text", F.lit("")))))


def byte_lengths(documents: DataFrame) -> DataFrame:
    """Input of `pack` for byte-level models: UTF-8 bytes of each text; equal texts form a cluster."""
    length = F.octet_length(F.coalesce("text", F.lit(""))).alias("length")
    return documents.select("doc_id", length, F.col("source").cast("string"), _copy_number().alias("cluster"))


def token_lengths_of(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Input of `pack` for texts without near copies: tokens of each text; equal texts form a cluster."""
    texts = documents.select("doc_id", "text", F.col("source").cast("string"), _copy_number().alias("cluster"))
    lengths = token_lengths.encoded_lengths(texts, vocabulary).select("doc_id", F.col("n_tokens").alias("length"), "source", "cluster")
    return stored(lengths, "token-lengths")


def linked_token_lengths(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Input of `pack` for any texts: tokens of each text; near copies form a cluster.

    Near copies are linked by 80 % of their five-word shingles. Texts without words, or
    without a doc_id and an equal one that has it, form clusters with equal texts.
    """

    def measure(rows: DataFrame) -> DataFrame:
        texts = rows.select("doc_id", "text", F.col("source").cast("string"), _copy_number().alias("copy"))
        return token_lengths.encoded_lengths(texts, vocabulary)

    linked = set_join.link_documents(documents, extend=measure)
    cluster = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), F.col("copy")).alias("cluster")
    return stored(linked.select("doc_id", F.col("n_tokens").alias("length"), "source", cluster), "token-lengths")
