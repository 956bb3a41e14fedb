"""Storing delivery summaries and profiling datasets from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paireval.operators.growing_profile import profile, summarise
from paireval.plans.outputs import read_parquet, write_parquet


def add_deliveries(pairs: DataFrame, datasets: DataFrame, store: str) -> None:
    """Stores a summary for each `delivery` in `pairs`; a delivery sent again replaces its own. Others aren't read."""
    write_parquet(summarise(pairs, datasets), store, partition_by=("delivery",), replace="dynamic")


def stored_profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of all datasets from the summaries of every delivery so far."""
    return profile(read_parquet(spark, store))
