"""Influence in a graph: a link from an influential vertex weighs more (PageRank)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkworks.session import ensure_checkpoint_dir
from sparkworks.sources.tables import bucketed


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, slice_links: int = 100_000) -> DataFrame:
    """Influence of every vertex in ``edges`` (src, dst): id, influence.

    Repeated links count once; loops and null ends give a vertex but no link. A
    vertex shares its influence among the vertices it links to; one without
    outgoing links shares it among all. Influence adds up to 1.

    Repeats until no vertex changes by more than ``tolerance`` of its own value.
    The change left over then shrinks by ``damping`` or faster each time, so values
    end within about ``tolerance / (1 - damping)`` of the solution. Each repetition starts
    from the mix of the last three results whose changes cancel out best (Anderson
    acceleration), which needs less than half as many where most links are mutual.

    Links are dealt out once, by source, and stay where they are, as one list per vertex;
    each repetition moves one row per vertex and one partial sum per task and target. The
    links of a vertex with more than ``slice_links`` of them are cut into slices on several tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("src <> dst").select("src", "dst").distinct().checkpoint()
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    slices = F.ceil(F.col("out") / slice_links).cast("int")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL").distinct()
    vertices = ids.join(out, "id", "left").checkpoint()
    n, n_idle = vertices.agg(F.count("id"), F.count_if(F.col("out").isNull())).first()
    if n == 0:
        return vertices.select("id", F.lit(0.0).alias("influence"))
    sliced = links.join(out.select(F.col("id").alias("src"), slices.alias("slices")), "src").select(
        "src", F.pmod(F.xxhash64("dst"), "slices").cast("int").alias("slice"), "dst")
    dealt = bucketed(sliced.groupBy("src", "slice").agg(F.collect_list("dst").alias("targets")), "src", "slice")

    none = F.lit(None).cast("double")
    ranks = vertices.select("id", "out", F.lit(1.0 / n).alias("start"), *[none.alias(c) for c in ("value", "change", "value_1", "change_1")])
    idle, idle_values = n_idle / n, []
    while True:
        shares = ranks.where("out IS NOT NULL").select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
            (F.col("start") / F.col("out")).alias("share"))
        received = (dealt.join(shares, ["src", "slice"]).select("share", F.explode("targets").alias("id"))
                    .groupBy("id").agg(F.sum("share").alias("received")))
        value = (1 - damping + damping * idle) / n + damping * F.coalesce("received", F.lit(0.0))
        # The aggregate below computes the new values, so the checkpoint need not.
        ranks = (ranks.join(received, "id", "left").select(
            "id", "out", value.alias("value"), (value - F.col("start")).alias("change"), F.col("value").alias("value_1"),
            F.col("change").alias("change_1"), F.col("value_1").alias("value_2"), F.col("change_1").alias("change_2"))
            .checkpoint(eager=False))
        now, (one, two) = F.col("change"), [F.col("change") - F.col(c) for c in ("change_1", "change_2")]
        left, idle, *sums = ranks.agg(
            F.max(F.abs(now / F.col("value"))), F.sum(F.when(F.col("out").isNull(), F.col("value")).otherwise(0.0)),
            *[F.coalesce(F.sum(x * y), F.lit(0.0)) for x, y in ((one, one), (one, two), (two, two), (one, now), (two, now))]).first()
        if left <= tolerance:
            return ranks.select("id", F.col("value").alias("influence"))
        back = np.linalg.lstsq(np.array([sums[:2], sums[1:3]]), np.array(sums[3:]))[0].tolist()
        mixed = lambda value, earlier: value - sum(b * (value - e) for b, e in zip(back, earlier))
        earlier = [F.coalesce(c, "value") for c in ("value_1", "value_2")]
        ranks = ranks.select("id", "out", mixed(F.col("value"), earlier).alias("start"), "value", "change", "value_1", "change_1")
        idle_values = [idle, *idle_values][:3]
        idle = mixed(idle, idle_values[1:])
