"""Exact top-k search by inner product, with data grouped around pivots.

Every vector belongs to the group of its nearest pivot, and each group is summed up
by its radius. For a query q, no member x of a group with pivot p and radius r can
score above ``q.p + |q| r``. A bounded sample of real vectors gives each query a
score that its k best reach at least; a query only goes to groups whose limit
reaches that score. Groups are cut into blocks, and queries stream through a block, so
memory is bounded however many copies one vector or group has. The number of groups
grows with the data. Scores are exact as long as they fit into 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkworks.llm.common import materialize

SAMPLE = 4096
# Fewest pivots; beyond that, the square root of the number of vectors, up to an eighth of the sample.
PIVOTS = 64
NO_SCORE = np.iinfo(np.int64).min
BLOCK = 8192
QUERIES_AT_ONCE = 256
ROW = "cell int, block int, is_query boolean, vec_id long, vector array<double>"


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * (rows.shape[1] if len(rows) else 0), rows.ravel())


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with each component x as floor(scale * x).

    Leaves out null vectors, vectors with null or non-finite components, and those
    whose length is not the most common one. Repeated rows count once.
    """
    usable = vectors.where("embedding is not null and size(embedding) > 0 and "
                           "forall(embedding, x -> x is not null and abs(cast(x as double)) < double('infinity'))")
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return (usable.where(F.size("embedding") == (width.width if width else 0))
            .select(F.col("vec_id").cast("long"), F.transform(
                "embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("vector"))
            .where("vec_id is not null").distinct())


def choose_pivots(sample: np.ndarray, n: int = PIVOTS, steps: int = 8) -> np.ndarray:
    """Centres of ``n`` clusters of the sample, by a few rounds of k-means."""
    pivots = sample[np.random.default_rng(0).permutation(len(sample))[:n]]
    for _ in range(steps):
        own = nearest(sample, pivots)
        sums = np.zeros_like(pivots)
        np.add.at(sums, own, sample)
        counts = np.bincount(own, minlength=len(pivots))[:, None]
        pivots = np.where(counts, sums / np.maximum(counts, 1), pivots)
    return pivots


def nearest(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots ** 2).sum(1) - 2 * rows @ pivots.T, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exactly: doubles are faster but hold only 53 bits."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k largest scores of each row, NO_SCORE left out; ties to the lower column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    row, column = np.nonzero((scores >= least) & (scores > NO_SCORE))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < k
    return row[keep], column[keep]


def top_k(vectors: DataFrame, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose id is divisible by
    ``every`` are the queries, and all rows with other ids their candidates. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and a query with fewer candidates gets them all. See ``scaled`` for the
    vectors that take no part.
    """
    rows = materialize(scaled(vectors), "vectors")
    taken = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if taken.empty:
        return rows.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score").limit(0)
    sample_ids, sample = taken.vec_id.to_numpy(), np.stack(taken.vector)
    pivots = choose_pivots(sample, max(PIVOTS, min(round(rows.count() ** 0.5), SAMPLE // 8)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch["vector"])
                cell = nearest(x, pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(np.linalg.norm(x - pivots[cell], axis=1)), *batch.columns],
                    ["cell", "distance", "vec_id", "vector"])

    data = materialize(rows.mapInArrow(assign, "cell int, distance double, vec_id long, vector array<double>"), "cells")
    groups = data.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()  # One row per pivot.
    radius, blocks = np.full(len(pivots), -np.inf), np.zeros(len(pivots), int)
    for cell, distance, n in groups:
        radius[cell], blocks[cell] = distance * (1 + 1e-9) + 1e-6, -(-n // BLOCK)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k0 in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(k0, QUERIES_AT_ONCE)
                ids, q = part["vec_id"].to_numpy(), as_matrix(part["vector"])
                seen = np.where(ids[:, None] == sample_ids, -np.inf, q @ sample.T)
                reached = np.partition(seen, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(q), -np.inf)
                limit = q @ pivots.T + np.linalg.norm(q, axis=1)[:, None] * radius
                # Some slack for rounding, which grows with the numbers.
                limit += 1e-6 + 1e-9 * np.linalg.norm(q, axis=1)[:, None] * (np.linalg.norm(pivots, axis=1) + np.maximum(radius, 0))
                query, cell = np.nonzero((limit >= reached[:, None]) & (blocks > 0))
                copies = blocks[cell]
                query, cell = np.repeat(query, copies), np.repeat(cell, copies)
                block = np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), pa.array(np.ones(len(cell), bool)),
                     pa.array(ids[query]), as_lists(q[query])], ["cell", "block", "is_query", "vec_id", "vector"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, ids, x = None, [], []
        for batch in batches:
            places = np.stack([batch["cell"].to_numpy(), batch["block"].to_numpy(),
                               batch["is_query"].to_numpy(zero_copy_only=False)], 1)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                part = batch.slice(a, b - a)
                if not part.num_rows:
                    continue
                if tuple(places[a, :2]) != where:
                    where, ids, x = tuple(places[a, :2]), [], []
                if not places[a, 2]:
                    ids.append(part["vec_id"].to_numpy())
                    x.append(as_matrix(part["vector"]))
                elif ids:
                    ids, x = [np.concatenate(ids)], [np.concatenate(x)]
                    for k0 in range(0, b - a, QUERIES_AT_ONCE):
                        few = part.slice(k0, QUERIES_AT_ONCE)
                        own = few["vec_id"].to_numpy()
                        scores = np.where(own[:, None] == ids[0], NO_SCORE, products(as_matrix(few["vector"]), x[0]))
                        row, column = best(scores, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own[row]), pa.array(ids[0][column]),
                             pa.array(scores[row, column])], ["query_id", "vec_id", "score"])

    n_blocks = F.element_at(F.array(*[F.lit(int(max(b, 1))) for b in blocks]), F.col("cell") + 1)
    members = data.select("cell", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int").alias("block"),
                          F.lit(False).alias("is_query"), "vec_id", "vector")
    queries = data.where(F.col("vec_id") % every == 0).select("vec_id", "vector").mapInArrow(send, ROW)
    found = (members.union(queries).repartition("cell", "block")
             .sortWithinPartitions("cell", "block", "is_query", "vec_id")
             .mapInArrow(solve, "query_id long, vec_id long, score long"))
    order = F.struct((-F.col("score")).alias("s"), "vec_id")
    return (found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score")))
