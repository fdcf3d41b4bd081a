"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.columns import stored

# Fewer links than this are not worth a second task.
TASK_LINKS = 100_000


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    return both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), "low")
    joined = links.join(least, F.col("a") == F.col("node"))
    return joined.selectExpr("inline(array(struct(a, low AS b), struct(b AS a, low AS b)))").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links (a, b)``, with the smallest node it can reach.

    The two star operations alternate until nothing changes; every link then leads from a node
    to its root. The number of steps grows with the logarithm of the graph's size. Links are
    aggregated and joined as tables in every step, and written to the shared folder. Few links
    are read by few tasks, and up to ``TASK_LINKS`` by one, which then needs no shuffle.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root").union(links.select("b", "b").distinct())
        before = state
        tasks = max(1, math.ceil(state[0] / TASK_LINKS))
        for star in (_large_star, _small_star):  # written apart, as Spark shuffles what a join has made larger in its estimate
            links = stored(star(links.coalesce(tasks)), "links")
