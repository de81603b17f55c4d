"""Document quality from a text classifier and from what else its site publishes.

A logistic model on measures of the whole text gives each document a chance of being
good. Those chances add up per host and per path. A host's share of good documents is
drawn towards the global share, and a path's towards its host's, the more so the fewer
documents there are; how strongly follows from how much hosts and paths differ
(empirical Bayes). The site's odds, without the document itself, then weigh on the
document's own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from sparkworks.llm.common import materialize
from sparkworks.llm.risk_rules import measured

#: Labelled documents the classifier is fitted on at most.
TRAINING = 20_000


def measures() -> list[Column]:
    """What the classifier sees of a text: densities and lengths, on like scales."""
    words = F.greatest("n_words", F.lit(1))
    share = [F.least(F.col(c) / words, F.lit(3.0)) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]
    return [*share, 5 * F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
            F.least(F.col("word_chars") / words, F.lit(20.0)) / 5, F.log1p("n_words") / 5]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a constant and of each column, by Newton steps that never go uphill."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, cost = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, x @ w) - y * (x @ w)) + w @ cost @ w / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + cost, x.T @ (y - p) - cost @ weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def strength(mean: Column, spread: Column) -> Column:
    """How many documents the prior counts for, from the variance of the true shares."""
    return F.least(F.greatest(mean * (1 - mean) / F.greatest(spread, F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(1e6))


def odds(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(share / (1 - share))


def assess(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text`` and the ``host`` and ``path`` columns).

    ``labels`` has ``doc_id`` and ``quality`` (1: good); a repeated label counts once,
    with the lowest quality. Returns ``doc_id``, ``evidence`` (the classifier's chance),
    ``host_share`` and ``path_share`` (posterior shares of good documents), ``score`` and
    ``kept`` (score of 0.5 or more). Null hosts and paths form a site of their own; a
    null text is an empty one. Without labels of both kinds every document is kept.
    """
    site = F.to_json(F.struct(F.col(f"`{host}`").alias("host"), F.col(f"`{path}`").alias("path")))
    rows = materialize(measured(docs.select("doc_id", "text", site.alias("site")), "site")
                       .select("doc_id", "stratum", F.array(*measures()).alias("x")), "text-measures")
    known = (labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(TRAINING))
    sample = rows.join(known, "doc_id").select("x", "quality").collect()
    good = np.array([r.quality == 1 for r in sample], float)
    if 0 < good.sum() < len(good):
        weights = fit_logistic(np.array([r.x for r in sample]), good).tolist()
    else:
        weights = [10.0] + [0.0] * len(measures())
    total = sum((F.lit(w) * F.col("x")[k] for k, w in enumerate(weights[1:])), F.lit(weights[0]))
    judged = rows.select("doc_id", F.get_json_object("stratum", "$.host").alias("host"),
                         F.get_json_object("stratum", "$.path").alias("path"), (1 / (1 + F.exp(-total))).alias("evidence"))

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("sum"),
                                               F.sum(F.col("evidence") * F.col("evidence")).alias("squares"))
    paths = materialize(paths, "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("sum").alias("host_sum"),
                                      F.sum("squares").alias("host_squares"))
    noise = lambda n, total, squares: F.greatest(squares / n - (total / n) ** 2, F.lit(0.0)) / n  # of a mean
    every = hosts.agg((F.sum("host_sum") / F.sum("host_n")).alias("mean")).first().mean
    mean = F.lit(0.5 if every is None else float(every))
    n, total, squares = F.col("host_n"), F.col("host_sum"), F.col("host_squares")
    between = F.avg((total / n - mean) ** 2 - noise(n, total, squares))
    host_prior = hosts.agg(strength(mean, between).alias("k")).first().k or 1.0
    hosts = hosts.withColumn("host_share", (host_prior * mean + total) / (host_prior + n))
    sites = paths.join(hosts.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
    within = F.avg((F.col("sum") / F.col("n") - F.col("host_share")) ** 2 - noise(F.col("n"), F.col("sum"), F.col("squares")))
    path_prior = sites.agg(strength(mean, within).alias("k")).first().k or 1.0
    sites = sites.select(F.col("h"), F.col("path").alias("p"), "host_share", "n", "sum")

    others = (path_prior * F.col("host_share") + F.col("sum") - F.col("evidence")) / (path_prior + F.col("n") - 1)
    score = 1 / (1 + F.exp(-(odds(F.col("evidence")) + odds(others) - odds(mean))))
    return (judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .select("doc_id", "evidence", "host_share", others.alias("path_share"), score.alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))


def without_rejected(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` without the documents of low quality; columns unchanged.

    Rows that share a doc_id go together if any of them is rejected; rows without one stay.
    """
    rejected = assess(docs, labels, host, path).where("not kept and doc_id is not null").select("doc_id").distinct()
    rejected = materialize(rejected, "rejected-documents")
    return docs.join(rejected, docs["doc_id"].cast("long") == rejected["doc_id"], "left_anti")
