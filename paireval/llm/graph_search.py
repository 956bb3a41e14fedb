"""Nearest neighbours through pruned proximity graphs, one for each shard of the vectors.

A greedy search from a central vector proposes neighbours for every vector. Of
these, robust pruning keeps the nearest one and drops all that are much nearer to a
kept neighbour than to the vector itself, so edges also lead far away. A
query walks every shard's graph with a beam of its nearest vectors so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paireval.llm.frames import share, stored

SHARD_ROWS = 8192
DEGREE = 28
BEAM = 64
RELAXATION = 1.2  # of distances, in the second pass; the first one prunes strictly
QUERIES_PER_BLOCK = 20_000
_AT_ONCE = 256
_EXPANDED = 4


def _nearest(queries: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray, start: np.ndarray, beam: int):
    """Beam search of several queries in step: ids and squared distances, nearest first, -1 where none."""
    n, norms = len(queries), (vectors * vectors).sum(axis=1)
    own = (queries * queries).sum(axis=1)
    rows = np.arange(n)
    seen = np.zeros((n, len(vectors) + 1), bool)
    seen[:, -1] = True  # neighbour -1
    ids, far = np.full((n, beam), -1), np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    fresh = np.broadcast_to(start, (n, len(start)))
    active = rows
    while True:
        known = seen[active[:, None], fresh]
        seen[active[:, None], fresh] = True
        away = norms[fresh] + own[active, None] - 2 * (vectors[fresh] @ queries[active][:, :, None])[:, :, 0]
        away[known] = np.inf
        if fresh.shape[1] > 1:  # one vector may be a neighbour of two opened ones
            order = np.argsort(fresh, axis=1)
            repeated = np.zeros(fresh.shape, bool)
            sorted_ids = np.take_along_axis(fresh, order, 1)
            np.put_along_axis(repeated, order[:, 1:], sorted_ids[:, 1:] == sorted_ids[:, :-1], 1)
            away[repeated] = np.inf
        every = np.concatenate([far[active], away], axis=1)
        order = np.argsort(every, axis=1)[:, :beam]
        far[active] = np.take_along_axis(every, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], fresh], axis=1), order, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], known], axis=1), order, 1)
        opened |= ~np.isfinite(far)
        active = rows[~opened.all(axis=1)]
        if not len(active):
            return np.where(np.isfinite(far), ids, -1), far
        chosen = np.argsort(opened[active], axis=1, kind="stable")[:, :_EXPANDED]
        skip = np.take_along_axis(opened[active], chosen, 1)
        from_ids = np.take_along_axis(ids[active], chosen, 1)
        opened[active[:, None], chosen] = True
        fresh = neighbours[from_ids]
        fresh[skip] = -1
        fresh = fresh.reshape(len(active), -1)


def _prune(vectors: np.ndarray, nodes: np.ndarray, pool: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """Robust pruning: at most `degree` neighbours for each node out of its row of the pool (-1: none)."""
    pool = np.sort(pool, axis=1)
    norms = (vectors * vectors).sum(axis=1)
    points = vectors[pool]
    distance = lambda to: norms[pool] + norms[to][:, None] - 2 * (points @ vectors[to][:, :, None])[:, :, 0]
    own = distance(nodes)
    alive = (pool >= 0) & (pool != nodes[:, None])
    alive[:, 1:] &= pool[:, 1:] != pool[:, :-1]
    kept, rows = np.full((len(nodes), degree), -1), np.arange(len(nodes))
    for i in range(degree):
        nearest = np.where(alive, own, np.inf).argmin(axis=1)
        some = alive[rows, nearest]
        if not some.any():
            break
        kept[some, i] = pool[rows, nearest][some]
        alive &= relaxation**2 * distance(pool[rows, nearest]) > own
        alive[rows, nearest] = False
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of each vector (-1: none) and the ids where searches start."""
    n = len(vectors)
    rng = np.random.default_rng(1)
    neighbours = rng.integers(0, n, (n, min(degree, n)))
    neighbours = np.pad(neighbours, ((0, 0), (0, degree - neighbours.shape[1])), constant_values=-1)
    centre = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin()
    start = np.unique(np.append(rng.integers(0, n, 7), centre))
    for relaxation in (1.0, RELAXATION):
        for nodes in np.array_split(rng.permutation(n), -(-n // _AT_ONCE)):
            found, _ = _nearest(vectors[nodes], vectors, neighbours, start, beam)
            neighbours[nodes] = _prune(vectors, nodes, np.concatenate([found, neighbours[nodes]], axis=1), degree, relaxation)
            # Edges back: each new neighbour considers the node in turn.
            ends = neighbours[nodes].ravel()
            sources = np.repeat(nodes, degree)[ends >= 0]
            ends = ends[ends >= 0]
            order = np.argsort(ends, kind="stable")
            ends, sources = ends[order], sources[order]
            targets, first, count = np.unique(ends, return_index=True, return_counts=True)
            place = np.arange(len(ends)) - np.repeat(first, count)
            incoming = np.full((len(targets), min(degree, count.max(initial=0))), -1)
            fits = place < incoming.shape[1]
            incoming[np.repeat(np.arange(len(targets)), count)[fits], place[fits]] = sources[fits]
            for part in np.array_split(np.arange(len(targets)), -(-len(targets) // 1024) or 1):
                pool = np.concatenate([neighbours[targets[part]], incoming[part]], axis=1)
                neighbours[targets[part]] = _prune(vectors, targets[part], pool, degree, relaxation)
    return neighbours, start


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: finite, not zero, without nulls, of the commonest length."""
    vector = F.col("embedding").cast("array<double>")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length[0] if length else 0))


def build_index(vectors: DataFrame, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its distinct vectors, their ids, and the graph between them.

    Equal vectors are one point of the graph, which keeps their `most` smallest ids: no
    result of that many neighbours can need another.
    """
    ranked = Window.partitionBy("vector").orderBy("vec_id")
    points = (
        vectors.withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") <= most)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    points = stored(points, "points")
    shards = points.count() // shard_rows + 1

    def build(table: pa.Table) -> pa.Table:
        ids = table.column("ids").combine_chunks()
        matrix = np.array(table.column("vector").combine_chunks().flatten()).reshape(len(table), -1)
        neighbours, start = build_graph(matrix.astype(np.float32))
        columns = [matrix.tobytes(), np.diff(np.array(ids.offsets)).astype(np.int64).tobytes(), np.array(ids.flatten()).tobytes()]
        columns += [neighbours.astype(np.int32).tobytes(), start.astype(np.int64).tobytes()]
        names = ["vectors", "copies", "ids", "neighbours", "start"]
        return pa.table({"rows": pa.array([len(table)], pa.int64()), **{n: pa.array([c], pa.binary()) for n, c in zip(names, columns)}})

    schema = "rows long, vectors binary, copies binary, ids binary, neighbours binary, start binary"
    dealt = points.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)))
    return stored(dealt.repartition(int(shards), "shard").groupBy("shard").applyInArrow(build, schema), "graphs")


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The k nearest other vectors found for each row that `is_query` selects.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double precision;
    ties go to the smaller vec_id. Vectors that are null, zero, hold a null or a
    value that isn't finite, or differ in length from most take no part. With
    fewer than k candidates all are returned. Queries are sent to the shards in blocks of bounded size.
    """
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors")
    index = build_index(vectors, k + 1)
    queries = vectors.where(is_query)
    count = queries.count() // QUERIES_PER_BLOCK + 1
    found = None
    for i in range(count):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == i).toArrow()
        matrix = np.array(block.column("vector").combine_chunks().flatten())
        matrix = matrix.reshape(len(block), len(matrix) // max(1, len(block)))
        own = _search(index, share(spark, (block.column("vec_id").to_numpy(), matrix)), k, beam)
        found = own if found is None else found.unionByName(own)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(index: DataFrame, block, k: int, beam: int) -> DataFrame:
    """The k nearest vectors of each shard for every query of a block."""

    def run(batches):
        query_ids, queries = block()
        for batch in batches:
            for row in batch.to_pylist():
                if not len(query_ids):
                    continue
                vectors = np.frombuffer(row["vectors"]).reshape(row["rows"], -1)
                ends = np.cumsum(np.frombuffer(row["copies"], np.int64))
                ids = np.frombuffer(row["ids"], np.int64)
                neighbours = np.frombuffer(row["neighbours"], np.int32).reshape(row["rows"], -1)
                start, small = np.frombuffer(row["start"], np.int64), vectors.astype(np.float32)
                for part in np.array_split(np.arange(len(queries)), -(-len(queries) // _AT_ONCE)):
                    near, _ = _nearest(queries[part].astype(np.float32), small, neighbours, start, beam)
                    out = []
                    for q, points in zip(part, near):
                        points = points[points >= 0]
                        away = np.sqrt(((vectors[points] - queries[q]) ** 2).sum(axis=1))
                        best = np.argsort(away, kind="stable")[: 2 * k + 2]
                        pairs = [(float(away[b]), int(v)) for b in best for v in ids[(ends[points[b] - 1] if points[b] else 0) : ends[points[b]]]]
                        own = int(query_ids[q])
                        out += [(own, v, d) for d, v in sorted(pairs) if v != own][:k]
                    columns = list(zip(*out)) or [[], [], []]
                    kinds = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"]
                    )

    return index.mapInArrow(run, "query_id long, vec_id long, score double")
