"""Removal of passages that repeat across a corpus, by windows of three lines.

Every three consecutive lines of a document, blank ones left out, form a window.
Where a window occurs more than once, all occurrences but the first (by doc_id,
then position) mark their lines, and marked lines are removed. Each removed line
has an equal one earlier in that order, so one copy of every line stays.

Many texts hold whole paragraphs in one line. Such lines are first broken into short
ones before each word whose hash is the smallest among any `RUN` words in a row. These places depend on
the nearest words only, so a passage is broken alike wherever it stands: each one of
6 x `RUN` + 3 words holds at least three whole pieces, also in the middle of a line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm import blocks
from paireval.llm.frames import annotate, stored, text_bytes
from paireval.llm.words import SPACES, find_words, range_hashes

LINES = 3
RUN = 8
SHORTEST = 20  # words that a repeated passage needs unless it has three whole lines


def _runs(values: np.ndarray, pick) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over every `RUN` values in a row."""
    return pick.reduce([values[i : len(values) - RUN + 1 + i] for i in range(RUN)])


def find_pieces(column: pa.Array, break_lines: bool):
    """Words of all texts, the first word of each piece (and the end), its line, and each text's range of pieces.

    A piece is a line that isn't blank or, with `break_lines`, a part of one.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, SPACES)
    edges = np.sort(np.concatenate([np.flatnonzero(data == 10), offsets[:-1]]), kind="stable")
    line = np.searchsorted(edges, words.starts, side="right")
    first = np.diff(line, prepend=-1) != 0
    if break_lines and len(line) >= RUN:
        smallest = np.where(line[: len(line) - RUN + 1] == line[RUN - 1 :], _runs(words.hashes, np.minimum), np.uint64(0))
        around = np.pad(smallest, RUN - 1)
        first |= _runs(around, np.maximum) == words.hashes
    starts = np.flatnonzero(first)
    return words, np.append(starts, len(line)), line[starts], np.searchsorted(starts, words.bounds)


def window_table(documents: DataFrame, break_lines: bool = True) -> DataFrame:
    """One row per document with a doc_id: doc_id, text_key, and the hashes of its windows in order."""

    def hashes(batch: pa.RecordBatch) -> dict:
        words, starts, _, bounds = find_pieces(batch.column("text"), break_lines)
        n = np.maximum(np.diff(bounds) - LINES + 1, 0)
        ends = np.cumsum(n)
        place = np.arange(ends[-1] if len(n) else 0) + np.repeat(bounds[:-1] - ends + n, n)
        found = range_hashes(words.hashes, starts[place], starts[place + LINES]).view(np.int64)
        return {"windows": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found, pa.int64()))}

    columns = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return annotate(columns, hashes, {"windows": pa.list_(pa.int64())}, keep=["doc_id", "text_key"])


def later_windows(windows: DataFrame) -> DataFrame:
    """Positions of all windows that stand in an earlier place too: doc_id, text_key, later."""
    repeated = windows.select(F.explode("windows").alias("window")).groupBy("window").count().where("count > 1")
    among = blocks.id_filter(repeated.select("window"))

    def find(batches):
        for batch in batches:
            lists = batch.column(2)
            hashes, ends = lists.flatten().to_numpy(), np.array(lists.offsets) - lists.offsets[0].as_py()
            found = np.flatnonzero(among(hashes))
            row = np.searchsorted(ends, found, side="right") - 1
            own = [batch.column(0).to_numpy()[row], batch.column(1).to_numpy()[row], (found - ends[row]).astype(np.int32), hashes[found]]
            for i in range(0, len(found), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 10_000]) for c in own], names=["doc_id", "text_key", "position", "window"])

    # Few windows repeat, so only these are shuffled with their places.
    places = stored(windows.mapInArrow(find, "doc_id long, text_key long, position int, window long"), "repeated-windows")
    place = F.struct("doc_id", "text_key", "position")
    first = places.groupBy("window").agg(F.min(place).alias("first"))
    later = places.join(first, "window").where(place != F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("later"))


def _long_runs(marked: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Only those runs of marked places that hold at least `least` in all."""
    edges = np.flatnonzero(np.diff(np.pad(marked.astype(np.int8), 1)))
    out = np.zeros(len(marked), bool)
    for a, b in zip(edges[::2], edges[1::2]):
        out[a:b] = sizes[a:b].sum() >= least
    return out


def cut_windows(texts: pa.Array, windows: list[list[int]], break_lines: bool = True, most: float = 1.0) -> list[tuple[str, int]]:
    """Each text without the passages that the windows at its positions cover, and how many lines lost words.

    Passages are three or more whole lines, or at least `SHORTEST` words. Where the latter would
    take more than the share `most` of all words, but not all, only whole lines go.
    """
    words, starts, line, bounds = find_pieces(texts, break_lines)
    sizes, offsets = np.diff(starts), text_bytes(texts)[1]
    begins = np.append(words.starts, 0)[starts]
    first = np.diff(line, prepend=-1) != 0
    out = []
    for text, own, a, b, offset in zip(texts.to_pylist(), windows, bounds[:-1], bounds[1:], offsets):
        marked = np.zeros(b - a, bool)
        for i in range(LINES):
            marked[np.array(own) + i] = True
        lines = np.flatnonzero(first[a:b])
        whole = _long_runs(np.logical_and.reduceat(marked, lines), np.ones(len(lines), int), LINES)
        covered = whole = np.repeat(whole, np.diff(np.append(lines, b - a)))
        if break_lines:
            covered = whole | _long_runs(marked, sizes[a:b], SHORTEST)
            if most * sizes[a:b].sum() < sizes[a:b][covered].sum() < sizes[a:b].sum():
                covered = whole
        out.append(_without_pieces(text.encode(), (begins[a:b] - offset).tolist(), covered.tolist()) if covered.any() else (text, 0))
    return out


def _without_pieces(text: bytes, begins: list[int], covered: list[bool]) -> tuple[str, int]:
    """`text` without the covered pieces, given where each piece's first word begins."""
    kept, changed, piece, at = [], 0, 0, 0
    for content in text.split(b"\n"):
        first = piece
        while piece < len(begins) and begins[piece] < at + len(content):
            piece += 1
        if any(covered[first:piece]):
            changed += 1
            cuts = [0, *(b - at for b in begins[first + 1 : piece]), len(content)]
            left = b"".join(content[cuts[i] : cuts[i + 1]] for i in range(piece - first) if not covered[first + i]).strip()
            kept += [left] if left else []
        else:
            kept.append(content)
        at += len(content) + 1
    return b"\n".join(kept).decode(), changed


def remove_repeated_windows(documents: DataFrame, break_lines: bool = True, most: float = 1.0) -> DataFrame:
    """`documents` with repeated passages cut from `text`, and `lines_removed`, the lines that lost words.

    Lines are compared by their words, A-Z like a-z. With `break_lines`, passages inside long lines are
    found as well; without, only those of three whole lines. A document that would lose more than the
    share `most` of its words, but not all, is rather a near copy than one with a pasted passage, and
    loses whole lines only. Null and empty texts stay as they are, and so do documents without a
    doc_id, which don't count as earlier places either. A document may end up empty. Equal rows
    are taken for copies of one document and keep the same text.

    Only documents that may hold a repeated passage are shuffled with their texts.
    """
    later = stored(later_windows(stored(window_table(documents, break_lines), "line-windows")), "later-windows")
    doubtful = blocks.may_be_among(later.select("doc_id"))
    marked = F.struct(*documents.columns).alias("document")
    rows = documents.where(doubtful).select(marked, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    joined = rows.join(later, ["doc_id", "text_key"], "left").select("document", F.col("document.text").alias("text"), "later")

    def cut(batch: pa.RecordBatch) -> dict:
        texts, removed = batch.column("text").to_pylist(), np.zeros(len(batch), np.int64)
        later = batch.column("later").to_pylist()
        rows = [row for row, windows in enumerate(later) if windows]
        found = cut_windows(batch.column("text").take(pa.array(rows, pa.int64())), [later[r] for r in rows], break_lines, most)
        for row, (text, lines) in zip(rows, found):
            texts[row], removed[row] = text, lines
        return {"text": texts, "lines_removed": removed}

    cleaned = annotate(joined, cut, {"text": pa.string(), "lines_removed": pa.int64()}, keep=["document"])
    kept = [c for c in documents.columns if c != "lines_removed"]
    cleaned = cleaned.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in kept), "lines_removed")
    return documents.where(~doubtful).select(*kept, F.lit(0).cast("long").alias("lines_removed")).unionByName(cleaned)
