"""Benchmark passages inside documents.

Every ten consecutive words of a benchmark item form a window; an item with
fewer words is one window. Hashes of all windows are sent to the tasks, which
scan the word windows of whole documents and compare each hit word by word.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import annotate, share, stored, text_bytes
from paireval.llm.words import NOT_ALPHANUMERIC, find_words, grams

WINDOW = 10
BLOCK_BYTES = 16 << 20

_FIELDS = {"n_words": pa.int64(), "spans": pa.list_(pa.list_(pa.int64())), "items": pa.list_(pa.string())}


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts, ends)).lower()


def _windows(rows: list, window: int) -> dict:
    """{number of words: (sorted hashes, {hash: {text of the window: item ids}})}"""
    found: dict = {}
    for item_id, text in rows:
        words = find_words(*text_bytes(pa.array([text], pa.string())), NOT_ALPHANUMERIC)
        data = np.frombuffer((text or "").encode(), np.uint8)
        n = min(window, len(words.hashes))
        for i, h in enumerate(grams(words.hashes, n).tolist() if n else []):
            own = found.setdefault(n, {}).setdefault(h, {})
            own.setdefault(_joined(data, words.starts[i : i + n], words.ends[i : i + n]), set()).add(str(item_id))
    return {n: (np.array(sorted(hashes), np.uint64), hashes) for n, hashes in found.items()}


def _scanner(windows):
    """The function that finds the windows in an Arrow batch of documents."""

    def scan(batch: pa.RecordBatch) -> dict:
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets, NOT_ALPHANUMERIC)
        spans: list = [[] for _ in range(len(batch))]
        items: list = [set() for _ in range(len(batch))]
        for n, (hashes, texts) in windows().items():
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes >> np.uint64(44)] = True
            own = grams(words.hashes, n)
            at = np.flatnonzero(maybe[own >> np.uint64(44)])
            at = at[hashes[np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)] == own[at]]
            rows = np.searchsorted(words.bounds, at, side="right") - 1
            inside = at + n <= words.bounds[rows + 1]
            for row, i in zip(rows[inside].tolist(), at[inside].tolist()):
                ids = texts[int(own[i])].get(_joined(data, words.starts[i : i + n], words.ends[i : i + n]))
                if ids:
                    spans[row].append((i - int(words.bounds[row]), i - int(words.bounds[row]) + n))
                    items[row] |= ids
        return {"n_words": np.diff(words.bounds), "spans": [merged(s) for s in spans], "items": [sorted(x) for x in items]}

    return scan


def merged(spans: list) -> list:
    """Overlapping or touching (start, end) ranges as the fewest ranges, in order."""
    out: list = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_benchmark_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Adds n_words, the word ranges `spans` that benchmark windows cover, and the `items` they belong to.

    Words are runs of letters, digits and characters beyond ASCII, A-Z as a-z.
    Null and empty texts have no words. Items without an id or without words are
    left out; items with one id are one item. `keep` names the input columns that stay, all by default.

    At most `block_bytes` of benchmark text are sent to the tasks at once. A
    larger benchmark is searched in several passes over a written copy of the documents,
    whose rows are numbered, and the findings of each row are put together.
    """
    spark = documents.sparkSession
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    passes = []
    for i in range(blocks):
        rows = [tuple(r) for r in (benchmark if blocks == 1 else benchmark.where(block == i)).collect()]
        passes.append(_scanner(share(spark, _windows(rows, window))))
    if blocks == 1:
        return annotate(documents, passes[0], _FIELDS, keep=keep)
    kept = [c for c in (documents.columns if keep is None else keep) if c not in _FIELDS]
    number = F.monotonically_increasing_id().alias("_row")
    rows = stored(documents.select(*dict.fromkeys([*kept, "text"]), number), "numbered-documents")
    found = None
    for scan in passes:
        own = annotate(rows.select("_row", "text"), scan, _FIELDS, keep=["_row"])
        found = own if found is None else found.unionByName(own)
    union = found.groupBy("_row").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    joined = rows.join(union, "_row").select(*kept, "n_words", "items", "_spans")
    fix = lambda batch: {"spans": [merged(s) for s in batch.column("_spans").to_pylist()]}
    return annotate(joined, fix, {"spans": _FIELDS["spans"]}, keep=[*kept, "n_words", "items"]).select(*kept, *_FIELDS)


def summary(found: DataFrame) -> DataFrame:
    """Per document: words, words hit, items hit, a digest of their ids and a verdict."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def remove_spans(found: DataFrame) -> DataFrame:
    """The documents with the hit words cut from `text`, what stands between two of them included."""

    def cut(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                text = texts[row].encode()
                words = find_words(*text_bytes(pa.array([texts[row]])), NOT_ALPHANUMERIC)
                for start, end in reversed(spans):
                    text = text[: words.starts[start]] + text[words.ends[end - 1] :]
                texts[row] = text.decode()
        return {"text": texts}

    return annotate(found, cut, {"text": pa.string()}).select(*[c for c in found.columns if c not in _FIELDS])
