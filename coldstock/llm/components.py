"""Connected components of a link table, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstock.session import ensure_checkpoint_dir

# Links that a task takes: a small table doesn't need as many tasks and files as the texts it came from.
TASK_LINKS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, component).

    Each round links every node to the smallest neighbour of itself and of its larger
    neighbours, which halves long chains, until the links form stars. Only the minimum of a
    node's neighbours is gathered, so a node may have any number of them.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = lambda x: x.select("a", "b").union(x.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    tasks = 1 + links.count() // TASK_LINKS
    total = None
    while True:
        # every larger neighbour moves to the smallest neighbour
        near = both(links).coalesce(tasks)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # then every smaller neighbour, and the node itself
        large = large.where("a <> b").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = small.where("a <> b").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == total:
            break
        total = state
    out = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return out.union(links.select(F.col("b"), F.col("b")).distinct())
