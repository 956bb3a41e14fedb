"""Smallest id that each id reaches over links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.frames import stored


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replaces the links of each id by links to the smallest id among them and itself.

    With `both_ways`, an id moves its larger neighbours; otherwise itself and its smaller ones.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("small").alias("id"), F.col("id").alias("small")))
    smallest = links.groupBy(F.col("id").alias("hub")).agg(F.least(F.min("small"), F.first("id")).alias("least"))
    moved = links.join(smallest, links["id"] == smallest["hub"])
    if both_ways:
        moved = moved.where("small > id").select(F.col("small").alias("id"), F.col("least").alias("small"))
    else:
        moved = moved.select(F.explode(F.array("id", "small")).alias("id"), F.col("least").alias("small"))
    return moved.where("id > small").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every linked id; the component is the smallest id it reaches.

    `links` has two columns of ids. Each round points all neighbours of an id at the
    smallest one, first the larger and then the smaller ones, until nothing moves; the
    number of rounds grows with the logarithm of the longest chain. Ids
    without a link to another id get no row.
    """
    a, b = links.columns[:2]
    current = stored(
        links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("small")).where("id > small").distinct(), "links"
    )
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("id", "small").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        current = stored(_towards_smallest(_towards_smallest(current, True), False), "links")
    smallest = current.select(F.col("small").alias("id"), F.col("small").alias("component")).distinct()
    return current.select("id", F.col("small").alias("component")).unionByName(smallest)
