"""Learning and saving a subword vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.operators import subwords
from paireval.plans.outputs import read_parquet, write_parquet

MERGES_SCHEMA = "rank int, left_symbol string, right_symbol string, symbol string, occurrences long"


def learn_vocabulary(spark: SparkSession, train: DataFrame, merges: int, out_dir: str) -> DataFrame:
    """Learns merges from the premises and hypotheses of `train` and writes them in order, with the first symbols."""
    write_parquet(subwords.word_counts(train, "premise", "hypothesis"), f"{out_dir}/words")
    words = read_parquet(spark, f"{out_dir}/words")
    write_parquet(words.select(F.explode(F.split("word", "")).alias("symbol")).filter("symbol != ''").distinct(), f"{out_dir}/first_symbols")
    learnt = subwords.learn_merges(words, merges)
    rows = [(rank, left, right, left + right, n) for rank, (left, right, n) in enumerate(learnt, 1)]
    write_parquet(spark.createDataFrame(rows, MERGES_SCHEMA), f"{out_dir}/merges")
    return read_parquet(spark, f"{out_dir}/merges", MERGES_SCHEMA)
