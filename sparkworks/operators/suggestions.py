"""Likely missing links of a graph, judged by shared contacts.

The score of two vertices is the sum over their shared contacts of
``1 / ln(links of the contact)``. Pairing up all contacts of a vertex costs the
square of their number, which only works for vertices with few links. So:

1. Each contact with at most ``busy_links`` links sends the list of its own contacts to
   all of them. A vertex then counts its candidates where the lists arrive, so pairs
   are never shuffled.
2. The busier contacts, few in number, are kept as a short list per vertex. They add no more
   to a candidate than the vertex's whole list weighs. Only candidates that could reach the
   ``k`` best with it have their lists compared, which completes their score.
3. A pair that shares busy contacts only scores no more than the vertex's whole list
   weighs, so it matters only to vertices whose ``k`` best so far do not beat that.
   All vertices with the same list score alike, so for these vertices lists are
   compared with lists, and only the first few members of the best lists are looked up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import ensure_checkpoint_dir

# Pairs that one task counts. They take it some 0.2 GB, whatever the size of the graph.
PAIRS_EACH = 500_000


def _weight(shared: Column) -> Column:
    return F.aggregate(shared, F.lit(0.0), lambda total, c: total + c["weight"])


def suggest_links(edges: DataFrame, k: int = 10, busy_links: int = 1000) -> DataFrame:
    """The ``k`` best candidates of every vertex: id, rank, suggested_id, common, score.

    ``edges`` (src, dst) count in both directions, repeats once; loops and null ends
    are ignored. Candidates share a contact and are not linked yet. ``common`` is the
    number of shared contacts, and the score is rounded to 6 decimals; ties go to the
    smaller id. The result does not depend on ``busy_links``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one_way = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    link = lambda id, contact: F.struct(F.col(id).alias("id"), F.col(contact).alias("contact"))
    links = one_way.distinct().select(F.explode(F.array(link("a", "b"), link("b", "a"))).alias("link")).select("link.*").checkpoint()
    degrees = links.groupBy("id").agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    weighed = links.join(degrees.where("degree > 1").select(
        F.col("id").alias("contact"), (1 / F.ln("degree")).alias("weight"), (F.col("degree") > busy_links).alias("busy")),
        "contact")
    busy = (weighed.where("busy").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("contact", "weight"))).alias("busy")).checkpoint())
    pairs = degrees.where(F.col("degree") <= busy_links).agg(F.sum(F.col("degree") * F.col("degree"))).first()[0] or 0
    best = _first_k(_scored(_hopeful(links, weighed.where("NOT busy"), busy, k, pairs), busy), k).checkpoint()

    more = _through_busy_contacts(links, degrees, busy, best, k)
    # A pair of both kinds has its full score in ``best``.
    merged = best.select("id", "suggested_id", "common", "score").union(more).groupBy("id", "suggested_id").agg(
        F.max("common").alias("common"), F.max("score").alias("score"))
    return _first_k(merged, k).select("id", "rank", "suggested_id", "common", "score")


def _hopeful(links: DataFrame, few: DataFrame, busy: DataFrame, k: int, pairs: int = 0) -> DataFrame:
    """Candidates that share a contact of ``few`` and may be among the ``k`` best: id, suggested_id, n, score without busy contacts.

    The lists are short beside the ``pairs`` they hold, so the number of tasks follows the pairs, not the bytes.
    """
    tasks = max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PAIRS_EACH))
    lists = (few.groupBy("contact").agg(F.first("weight").alias("weight"), F.collect_list("id").alias("others"))
             .select(F.explode("others").alias("id"), "weight", "others"))
    # Links come along without a weight, to leave out who is linked already.
    linked = links.select("id", F.lit(None).cast("double").alias("weight"), F.array("contact").alias("others"))
    found = (lists.union(linked).repartition(tasks, "id").select("id", "weight", F.explode("others").alias("suggested_id"))
             .where("id <> suggested_id").groupBy("id", "suggested_id")
             .agg(F.count("weight").alias("n"), F.count("*").alias("rows"), F.sum("weight").alias("score"))
             .where("n = rows").drop("rows"))
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "suggested_id").rowsBetween(Window.unboundedPreceding, 0)
    # The window sorts by id, which the join needs too, so pairs are sorted once.
    # The last digit of the result is rounded, so leave room for it.
    return (found.withColumn("kth", F.nth_value("score", k).over(order))
            .join(busy.select("id", _weight(F.col("busy")).alias("most")), "id", "left")
            .where(F.col("kth").isNull() | (F.col("score") + F.coalesce("most", F.lit(0.0)) >= F.col("kth") - 2e-6))
            .drop("most", "kth"))


def _scored(pairs: DataFrame, busy: DataFrame) -> DataFrame:
    """``pairs`` with the busy contacts that both have: id, suggested_id, common, score."""
    # Only the contacts travel with the pairs; their weights are in the other list.
    other = busy.select(F.col("id").alias("suggested_id"), F.col("busy.contact").alias("other_busy"))
    both = F.coalesce(F.filter("busy", lambda c: F.array_contains("other_busy", c["contact"])),
                      F.array().cast(busy.schema["busy"].dataType))
    return (pairs.join(other, "suggested_id", "left").join(busy, "id", "left")
            .withColumn("both", both)
            .select("id", "suggested_id", (F.col("n") + F.size("both")).alias("common"),
                    F.round(F.col("score") + _weight(F.col("both")), 6).alias("score")))


def _first_k(scored: DataFrame, k: int) -> DataFrame:
    # Spark keeps k rows per id in every task before it shuffles.
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "suggested_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _through_busy_contacts(links: DataFrame, degrees: DataFrame, busy: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Candidates reached through busy contacts alone, for vertices that may prefer them."""
    lists = busy.select("id", "busy", F.sha2(F.to_json("busy"), 256).alias("list"))
    kth = best.where(F.col("rank") == k).select("id", F.col("score").alias("kth"))
    # Linked vertices are left out later, so look at that many members more.
    short = (lists.join(kth, "id", "left").where(F.coalesce(F.round(_weight(F.col("busy")), 6) >= F.col("kth"), F.lit(True)))
             .join(degrees, "id").select("id", "list", "busy", (F.col("degree") + k + 1).alias("need")).checkpoint())
    seekers = short.groupBy("list").agg(F.first("busy").alias("busy"), F.max("need").alias("need"))
    groups = lists.groupBy("list").agg(F.first("busy").alias("busy"), F.count(F.lit(1)).alias("members"))
    reach = lambda df, name: df.select(F.col("list").alias(name), *[c for c in df.columns if c in ("need", "members")],
                                       F.explode("busy").alias("c")).select("*", "c.*").drop("c")
    matches = (reach(seekers, "list").join(reach(groups, "other").drop("weight"), "contact").groupBy("list", "other")
               .agg(F.first("need").alias("need"), F.first("members").alias("members"),
                    F.count(F.lit(1)).alias("common"), F.round(F.sum("weight"), 6).alias("score")))
    # Lists are needed until the better ones alone have enough members.
    millionths = F.round(F.col("score") * -1_000_000).cast("long")
    better = Window.partitionBy("list").orderBy(millionths).rangeBetween(Window.unboundedPreceding, -1)
    useful = matches.withColumn("before", F.coalesce(F.sum("members").over(better), F.lit(0))).where("before < need")
    most = seekers.agg(F.max("need")).first()[0] or 0
    members = (lists.withColumn("nth", F.row_number().over(Window.partitionBy("list").orderBy("id")))
               .where(F.col("nth") <= most).select(F.col("list").alias("other"), F.col("id").alias("suggested_id"), "nth"))
    choices = (useful.join(members, "other").where("nth <= need")
               .withColumn("place", F.row_number().over(
                   Window.partitionBy("list").orderBy(F.col("score").desc(), "suggested_id")))
               .where("place <= need").select("list", "suggested_id", "common", "score", "place"))
    return (short.drop("busy").join(choices, "list").where("place <= need AND id <> suggested_id")
            .join(links.select("id", F.col("contact").alias("suggested_id")), ["id", "suggested_id"], "left_anti")
            .select("id", "suggested_id", "common", "score"))
