"""Length histogram and best-fit packing against plain Python."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken

import sys

sys.path.insert(0, os.path.dirname(__file__))
import corpus
from paireval.llm import packing, queries, token_lengths


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 10, 500, 7, 10_000]
    table = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    rows = {r.n_tokens: r for r in table.collect()}
    assert sorted(rows) == sorted(set(lengths))
    for limit, r in rows.items():
        assert r.documents == lengths.count(limit)
        assert r.longer_documents == sum(n > limit for n in lengths)
        assert r.longer_tokens == sum(n for n in lengths if n > limit)
        assert r.kept_tokens == sum(min(n, limit) for n in lengths)
        assert r.cut_tokens == sum(max(0, n - limit) for n in lengths)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    for r in token_lengths.at_limits(table, [1, 8, 499, 10**6]).collect():
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths)
        assert r.longer_documents == sum(n > r.context_limit for n in lengths)
    assert token_lengths.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_encoded_lengths_of_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(path)
    texts = corpus.odd_texts()
    found = token_lengths.encoded_lengths(corpus.documents(spark, texts), path.replace(".json", ".tiktoken"))
    for r in found.collect():
        assert r.n_tokens == len(encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


def test_very_long_gaps(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    encoder = Tokenizer.from_file(f"{path}.json")
    n = token_lengths.LONG_GAP
    texts = ["ab" + " " * n + "cd", "\n" * n + "x", " " * n, "a" + "\n " * n + "b" + "\t" * n + "\n\u3000c", "x" + " " * (n - 1) + "y"]
    rows = [*enumerate(texts), (9, "a" + " " * 1_500_000 + "b"), (10, "\n" * 1_500_000)]
    found = token_lengths.encoded_lengths(spark.createDataFrame(rows, "id int, text string"), f"{path}.tiktoken")
    counts = {r.id: r.n_tokens for r in found.collect()}
    assert [counts[i] for i in range(len(texts))] == [len(encoder.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counts[9] > 2 and counts[10] > 0


def test_equal_words_are_encoded_once_without_changing_lengths(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    encoder = Tokenizer.from_file(f"{path}.json")
    pieces = ["word", "É", "é", "\u4e2d", "'s", "7", "!", "\x1c", "\u200b", "\u0301", " ", " ", " ", "\n", "\t", "\x85", "\xa0", "\u3000", "\u2003"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(pieces, k=choose.randrange(40))) for _ in range(3000)]
    found = token_lengths.encoded_lengths(spark.createDataFrame([*enumerate(texts)], "id int, text string"), f"{path}.tiktoken")
    counts = {r.id: r.n_tokens for r in found.collect()}
    assert [counts[i] for i in range(len(texts))] == [len(encoder.encode(t, add_special_tokens=False).ids) for t in texts]

    counters: list = []
    monkeypatch.setattr(token_lengths, "annotate", lambda documents, count, *_, **__: counters.append(count))
    token_lengths.encoded_lengths(found, f"{path}.tiktoken")
    encoded: list = []

    class Counting(tiktoken.Encoding):
        def encode_ordinary(self, text):
            encoded.append(len(text))
            return super().encode_ordinary(text)

        def encode_to_numpy(self, text, **options):
            encoded.append(len(text))
            return super().encode_to_numpy(text, **options)

    monkeypatch.setattr(tiktoken, "Encoding", Counting)
    text = "the same words again " * 1000
    counted = counters[0](pa.record_batch([pa.array([text] * 20)], names=["text"]))["n_tokens"]
    assert counted.tolist() == [len(encoder.encode(text, add_special_tokens=False).ids)] * 20
    assert sum(encoded) < 1000


def _check(places, documents, capacity):
    by_document, by_sequence = {}, {}
    info = {d: (n, s, c) for d, n, s, c in documents}
    for doc_id, start, length, sequence, position in places:
        by_document.setdefault(doc_id, []).append((start, length))
        if sequence is not None:
            by_sequence.setdefault(sequence, []).append((position, length, doc_id))
    for doc_id, (n, _, _) in info.items():
        end = 0
        for start, length in sorted(by_document[doc_id]):
            assert start == end
            end += length
        assert end == (n or 0)
    for pieces in by_sequence.values():
        end = 0
        for position, length, _ in sorted(pieces):
            assert position == end
            end += length
        assert end <= capacity
        for kind in (1, 2):
            values = [info[d][kind] for _, _, d in pieces if info[d][kind] is not None]
            assert len(values) == len(set(values))
    return len(by_sequence)


def test_packing_keeps_all_text_and_avoids_conflicts(spark):
    documents = [(i, (i * 37) % 230, f"s{i % 7}" if i % 9 else None, i % 50 if i % 4 else None) for i in range(400)]
    documents += [(400, None, None, None), (401, 0, "s1", 3), (402, 1000, "s1", 3), (403, 100, "s1", 3)]
    table = spark.createDataFrame(documents, "doc_id long, length long, source string, cluster long")
    places = [tuple(r) for r in packing.pack(table, capacity=100, group_rows=150).collect()]
    _check(places, documents, 100)
    free = [(i, n, None, None) for i, n, _, _ in documents]
    sequences = _check(packing.best_fit([(d, n or 0, s, c) for d, n, s, c in free], 100), free, 100)
    assert sequences <= 1.03 * sum(n or 0 for _, n, _, _ in free) / 100 + 1


def test_tightest_compatible_sequence_is_chosen():
    # Rooms 30 (source a) and 50 (source b) are open; the next text of source a must pass over the tighter one.
    places = packing.best_fit([(1, 70, "a", None), (2, 50, "b", None), (3, 20, "a", None), (4, 20, "c", None)], 100)
    sequence = {doc_id: s for doc_id, _, _, s, _ in places}
    assert sequence[3] == sequence[2] and sequence[4] in (sequence[1], sequence[2])


def test_packing_of_texts(spark):
    table = packing.byte_lengths(corpus.documents(spark, corpus.odd_texts(), repeat=2))
    total = packing.pack(table).groupBy().sum("length").first()[0]
    assert total == 2 * sum(len((t or "").encode()) for t in corpus.odd_texts())
    assert packing.pack(table.limit(0)).count() == 0


def test_packing_counts_tokens_and_parts_near_copies(spark, tmp_path):
    near = corpus.words(1, 100)
    texts = [" ".join(near), " ".join([*near[:-1], "other"]), "the same " * 3000, " \n", " \n"]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)] + [(None, texts[0], "s9"), (None, "no id", "s10"), (None, "No id", "s11")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    clusters = packing.linked_token_lengths(spark.read.parquet(f"{tmp_path}/documents.parquet"), queries.vocabulary_path(folder))
    by_source = {r.source: r.cluster for r in clusters.collect()}
    assert by_source["s0"] == by_source["s1"] == by_source["s9"] and by_source["s3"] == by_source["s4"]
    assert by_source["s10"] == by_source["s11"] and len(set(by_source.values())) == 4
    places = queries.packed_sequences(spark, str(tmp_path), folder).collect()
    sequence = {r.doc_id: r.sequence_id for r in places if r.doc_id is not None}
    assert sequence[0] != sequence[1]
    assert len(texts[2]) > packing.CAPACITY and [r.start for r in places if r.doc_id == 2] == [0]
