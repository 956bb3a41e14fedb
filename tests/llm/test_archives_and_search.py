"""WARC round trip, and neighbours against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from paireval.llm import archives, graph_search


def test_archives_round_trip(spark, out_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 9
    html = [None, "", "short", "short", long, long + "x", long, long, "\r\n\r\n" * 60, "y" * 100, "y" * 100, "z" * 99, "z" * 99]
    rows = [(i, f"http://example.org/{i}\r\nX: 1" if i % 4 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, f"{out_dir}/warc")
    found = {r.page_id: r for r in archives.read_archives(spark, f"{out_dir}/warc").collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        payload = (h or "").encode()
        first = html.index(h) if len(payload) >= 100 else i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first))
        assert r.payload == (payload if first == i else None)
    archives.write_archives(pages.limit(0), f"{out_dir}/none")
    assert archives.read_archives(spark, f"{out_dir}/none").count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).astype(np.float32).tolist() for i in range(1500)}
    vectors |= {i: vectors[7] for i in range(1500, 1560)}  # equal vectors: ties go to smaller ids
    odd = {2000: None, 2010: [], 2020: [0.0] * 16, 2030: [math.nan] * 16, 2040: [None] * 16, 2050: [1.0] * 3, 2060: [math.inf] * 16}
    table = spark.createDataFrame([*(vectors | odd).items()], "vec_id long, embedding array<float>")
    found = graph_search.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), float)
    got: dict = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1560, 10):
        away = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        want = [(int(ids[i]), away[i]) for i in np.lexsort((ids, away)) if ids[i] != q][:10]
        assert len(got[q]) == 10 and all(abs(away[v] - s) < 1e-12 for v, s in got[q])
        hits += len({v for v, _ in want} & {v for v, _ in got[q]})
        if q >= 1500:
            assert got[q] == want
    assert len(got) == 156 and hits >= 0.95 * 1560
    few = graph_search.nearest_neighbours(table.where("vec_id < 4"), F.lit(True))
    assert few.count() == 12
    assert graph_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
