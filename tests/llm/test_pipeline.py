"""The stages of the pipeline over a small corpus with odd rows."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(__file__))
import corpus
import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    near = corpus.words(1, 200)
    item = corpus.words(2, 30)
    passage = "\n".join(" ".join(corpus.words(s, 20)) for s in (3, 4, 5, 6))
    clean = [" ".join(corpus.words(50 + i, 60, 9000)) for i in range(20)]
    texts = corpus.odd_texts() + clean + [" ".join(near), " ".join(near[:-1]), passage, "own start\n" + passage, " ".join(item)]
    documents = corpus.documents(spark, texts)
    folder = str(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item[5:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    first = len(corpus.odd_texts())
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, folder)
        assert kept.dtypes == documents.dtypes
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert set(range(first, first + 21)) <= set(rows)
    assert first + 21 not in rows and first + 24 not in rows and rows[first + 23] == "own start"
    packed = corpus_pipeline.STAGES[4][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == set(rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0


def test_documents_without_an_id_are_judged_too(spark, tmp_path):
    item = corpus.words(2, 30)
    # Made up for the test: "vile" words stand for harmful texts.
    harmful = [" ".join(["vile%d" % (i % 7)] * 3 + ["vile"] * 20) for i in range(60)]
    clean = [" ".join(corpus.words(50 + i, 60, 9000)) for i in range(60)]
    rows = [*enumerate(harmful + clean), (None, harmful[0]), (None, clean[0] + " end"), (None, " ".join(item)), (500, " ".join(item))]
    folder = str(tmp_path)
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item[5:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, corpus_pipeline.drop_toxic(spark, documents, folder), folder)
    expected = [*enumerate(clean, 60), (None, clean[0] + " end")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
