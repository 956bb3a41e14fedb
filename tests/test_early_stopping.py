"""Training in rounds: it learns, stops, resumes, and doesn't depend on partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paireval.operators import gradient_classifier as model
from paireval.plans import early_stopping
from paireval.plans.outputs import read_parquet

COLUMNS = "pair_id long, dataset_id long, split string, premise string, hypothesis string, label long"


@pytest.fixture(scope="module")
def pairs(spark):
    """Two datasets in which a word of the hypothesis gives most labels away, and one without validation rows."""
    rng, rows = random.Random(3), []
    for i in range(1500):
        label = rng.randrange(3)
        hint = ("so", "maybe", "not")[label if rng.random() < 0.9 else rng.randrange(3)]
        words = [f"w{rng.randrange(200)}" for _ in range(8)]
        split = "validation" if i % 5 == 0 else "test" if i % 5 == 1 else "train"
        rows.append((i, 1 + i % 2, split, " ".join(words), " ".join([hint, *words[:4]]), label))
    rows += [(9000, 3, "train", "a", "b", 0), (9001, 4, "validation", "a", "b", 0), (9002, 1, "train", None, "b", 0), (9003, 1, "train", "a", "b", 7)]
    return spark.createDataFrame(rows, COLUMNS)


def _rows(frame):
    return {(r.dataset_id, r.round): r for r in frame.collect()}


def test_rounds_learn_and_stop(spark, pairs, out_dir):
    found = _rows(early_stopping.train_with_early_stopping(spark, pairs, out_dir))
    for dataset in (1, 2):
        own = [found[dataset, n] for n in range(1, 5) if (dataset, n) in found]
        accuracies = [r.eval_accuracy for r in own]
        best = accuracies.index(max(accuracies))
        assert max(accuracies) > 0.75
        assert [r.selected for r in own] == [i == best for i in range(len(own))]
        assert len(own) == min(4, best + 1 + early_stopping.PATIENCE)
        chosen = read_parquet(spark, f"{out_dir}/model/chosen").where(F.col("dataset_id") == dataset).first()
        assert chosen["round"] == best + 1 and chosen.label_map[2] == "contradiction"
    assert {d for d, _ in found} == {1, 2}
    examples = read_parquet(spark, f"{out_dir}/examples/validation")
    again = model.score(examples, read_parquet(spark, f"{out_dir}/model/weights").drop("round"))
    right = again.where("dataset_id = 1").agg(F.avg((F.col("gold") == F.col("pred")).cast("int"))).first()[0]
    assert right == max(r.eval_accuracy for (d, _), r in found.items() if d == 1)


def test_a_stopped_run_goes_on_and_partitions_do_not_matter(spark, pairs, out_dir):
    early_stopping.train_with_early_stopping(spark, pairs, f"{out_dir}/a", most_rounds=1)
    went_on = _rows(early_stopping.train_with_early_stopping(spark, pairs, f"{out_dir}/a", resume=True))
    whole = _rows(early_stopping.train_with_early_stopping(spark, pairs.where("split != 'test'").repartition(7), f"{out_dir}/b"))
    assert went_on.keys() == whole.keys()
    for key, r in whole.items():
        assert went_on[key].eval_loss == pytest.approx(r.eval_loss, abs=1e-9) and went_on[key].selected == r.selected


def test_chunks_share_what_they_learn(spark, pairs):
    rows = pairs.where("dataset_id < 3 and label < 3 and premise is not null").withColumn("label", F.col("label").cast("int"))
    train = model.examples(rows.where("split = 'train'"), chunk_rows=100)
    assert train.select("dataset_id", "chunk").distinct().count() > 6
    weights = None
    for _ in range(3):
        weights = model.train_round(train, weights or spark.createDataFrame([], "dataset_id long, feature int, w array<double>"))
    scored = model.score(model.examples(rows.where("split = 'test'")), weights)
    assert scored.agg(F.avg((F.col("gold") == F.col("pred")).cast("int"))).first()[0] > 0.75
