"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkworks.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has long columns ``u`` and ``v``; direction, repeats and loops do
    not matter. Returns ``node`` and ``component``; nodes without a link to
    another node are absent. Alternates the large-star and small-star steps,
    which turn any graph into stars around each component's smallest node in a
    logarithmic number of rounds. A node with very many links is handled by
    aggregates and joins, which Spark can split, never by gathering its links.
    Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = (both.where("v > u").join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(smallest, "u").where("v <> m").select("v", "m")
                 .union(smallest.select("u", "m")).toDF("u", "v").distinct().checkpoint())
    return (edges.toDF("node", "component")
            .union(edges.select("v", "v").distinct()))
