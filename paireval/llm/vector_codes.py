"""Vectors compressed to one byte per part, by codebooks that a metric tree searches.

Components become integers, so that codes, codebooks and errors are exact and don't depend
on how rows are partitioned. Each part of a vector is replaced by the number of the nearest
entry of that part's codebook. Entries lie in a geometric near-neighbour access tree: each
node has split points and keeps, for every split point and every child, the range of distances
between them. Distances from a query to the split points then rule out whole children.
"""

from __future__ import annotations

import hashlib
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import share, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
SPLITS = 6
_SLACK = 2.0**-48  # more than the rounding of a square root, a sum and a product


class Node(NamedTuple):
    """Split points with the distance ranges to the entries below each of them."""

    splits: np.ndarray  # entry numbers
    nearest: np.ndarray  # [split, child]: no entry of the child is nearer to the split point
    farthest: np.ndarray  # [split, child]: none is farther
    children: list  # one node per split point, None where no entries are left


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of `a` to all rows of `b`, which hold integers."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        apart = a[:, i, None] - b[None, :, i]
        total += apart * apart
    return total


def build_tree(entries: np.ndarray, ids: np.ndarray | None = None) -> Node | None:
    """The tree over `entries`. Split points are chosen far from each other, the first one with the smallest number."""
    ids = np.arange(len(entries)) if ids is None else ids
    if not len(ids):
        return None
    own = squared_distances(entries[ids], entries[ids])
    chosen = [0]
    while len(chosen) < min(SPLITS, len(ids)):
        away = own[:, chosen].min(axis=1)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    rest = np.setdiff1d(np.arange(len(ids)), chosen)
    home = own[np.ix_(rest, chosen)].argmin(axis=1)
    away = np.sqrt(own[chosen])
    nearest, farthest = np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf)
    children = []
    for child in range(len(chosen)):
        below = rest[home == child]
        if len(below):
            nearest[:, child], farthest[:, child] = away[:, below].min(axis=1), away[:, below].max(axis=1)
        children.append(build_tree(entries, ids[below]))
    return Node(ids[chosen], nearest * (1 - _SLACK), farthest * (1 + _SLACK), children)


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each query; the smallest number on ties.

    A child is skipped only if all its entries are surely farther than the nearest one so far: bounds are rounded so
    that they never rule out too much, and which entry wins is decided on exact integers.
    """
    best = np.full(len(queries), np.iinfo(np.int64).max)
    number = np.full(len(queries), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        exact = squared_distances(queries[rows], entries[node.splits])
        for split, away in zip(node.splits, exact.T):
            better = (away < best[rows]) | ((away == best[rows]) & (split < number[rows]))
            best[rows[better]], number[rows[better]] = away[better], split
        away = np.sqrt(exact)
        for child, below in enumerate(node.children):
            if below is None:
                continue
            reach = np.sqrt(best[rows])[:, None]
            too_near = (away + reach) * (1 + _SLACK) < node.nearest[:, child]
            too_far = (node.farthest[:, child] + reach) * (1 + _SLACK) < away
            left = rows[~(too_near | too_far).any(axis=1)]
            if len(left):
                visit(below, left)

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return number, best


def cuts(size: int) -> list[int]:
    """Where the parts of a vector of `size` components begin and end: equal ones, if `size` allows."""
    return [i * size // PARTS for i in range(PARTS + 1)]


def whole_components(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of each component, held within what keeps squared distances of whole vectors in 64 bits."""
    most = isqrt(2**60 // max(1, vectors.shape[1]))
    return np.clip(np.floor(vectors * SCALE), -most, most).astype(np.int64)


def complete_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("embedding").isNotNull() & F.forall(F.col("embedding").cast("array<double>"), number))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _improved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused ones stay.

    Each task sends one sum per part and entry, whatever its number of rows.
    """
    held = share(vectors.sparkSession, ([build_tree(entries) for entries in codebooks], codebooks))
    bounds = cuts(sum(entries.shape[1] for entries in codebooks))

    def run(batches):
        trees, books = held()
        size = len(books[0])
        counts = np.zeros((PARTS, size), np.int64)
        sums = np.zeros((bounds[-1], size), np.int64)
        for batch in batches:
            whole = whole_components(_matrix(batch.column(0)))
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                number, _ = nearest_entries(trees[part], books[part], whole[:, a:b])
                counts[part] += np.bincount(number, minlength=size)
                for i in range(a, b):
                    np.add.at(sums[i], number, whole[:, i])
        part, entry = np.nonzero(counts)
        rows = [sums[bounds[p] : bounds[p + 1], e].tolist() for p, e in zip(part, entry)]
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry], pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])

    found = vectors.select("embedding").mapInArrow(run, "part int, entry int, n long, sums array<long>")
    widest = max(b - a for a, b in zip(bounds[:-1], bounds[1:]))
    totals = found.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(widest)]
    )
    better = [entries.copy() for entries in codebooks]
    for row in totals.collect():  # at most one row per part and entry
        width = bounds[row.part + 1] - bounds[row.part]
        better[row.part][row.entry] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return better


def fit_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """One codebook per part, from the vectors that `complete_vectors` keeps; empty without vectors.

    They start as the parts of the vectors with the smallest vec_ids and are improved in a fixed number of rounds
    over all vectors.
    """
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    if not first:
        return []
    whole = whole_components(np.array([row.embedding for row in first], np.float64))
    bounds = cuts(whole.shape[1])
    codebooks = [whole[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for _ in range(ROUNDS):
        codebooks = _improved(vectors, codebooks)
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    return hashlib.sha256(numbers.encode()).hexdigest()


def encode(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Adds `code`, two hex digits per part, and `error`, the squared distance to what the code stands for."""
    held = share(vectors.sparkSession, ([build_tree(entries) for entries in codebooks], codebooks))
    bounds = cuts(sum(entries.shape[1] for entries in codebooks))
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    schema = vectors.select(*kept, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema

    def run(batches):
        trees, books = held()
        for batch in batches:
            whole = whole_components(_matrix(batch.column("embedding")))
            numbers, errors = np.zeros((len(whole), PARTS), np.uint8), np.zeros(len(whole), np.int64)
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                numbers[:, part], away = nearest_entries(trees[part], books[part], whole[:, a:b])
                errors += away
            digits = numbers.tobytes().hex()
            codes = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            columns = [batch.column(c) for c in kept] + [pa.array(codes, pa.string()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "code", "error"])

    return vectors.mapInArrow(run, schema)


def compress(embeddings: DataFrame, label: str = "label") -> DataFrame:
    """Codes of all complete vectors: vec_id, code, error, label_error and codebooks_sha256.

    `label_error` sums the error over all vectors with an equal `label`, nulls together; it is null if it exceeds 64
    bits. Vectors that are null or hold a null or a value that isn't finite take no part, nor do those of another
    length than most (the smallest such length on ties). Components beyond what squared distances can hold in 64 bits
    count as that bound (about 500,000 for 64 components). With fewer vectors than entries, codebooks are smaller.
    Rows that repeat a vec_id are all returned.
    """
    complete = complete_vectors(embeddings).select("vec_id", "embedding", F.col(label).alias("label"))
    length = complete.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = complete.where(F.size("embedding") == (length[0] if length else 0))
    codebooks = fit_codebooks(vectors)
    if codebooks:
        coded = stored(encode(vectors, codebooks), "codes")
    else:
        coded = vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    totals = coded.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    digest = F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("own"))).select("vec_id", "code", "error", "label_error", digest)
