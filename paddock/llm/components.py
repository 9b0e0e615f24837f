"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def component_roots(links: DataFrame) -> DataFrame:
    """``a`` and ``root`` of every linked node that is not itself the smallest of its component.

    ``links`` has columns ``a`` and ``b``. Each round first hangs larger
    neighbours, then smaller ones, below a node's smallest neighbour; the links
    become one star per component after about log(n) rounds. Every round is
    stored.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.join(_smallest_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), "larger-neighbours")
        down = larger.join(_smallest_neighbour(larger), "a")
        smaller = down.select(F.col("b").alias("a"), F.col("least").alias("b")).union(down.select("a", F.col("least").alias("b")))
        links = stored(smaller.filter("a <> b").distinct(), "smaller-neighbours")
        new = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if new == state:
            return links.withColumnRenamed("b", "root")
        state = new
