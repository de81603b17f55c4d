"""Merkle manifest of a data set: one hash that vouches for every document.

Each document is a leaf. Per source, every 16 consecutive nodes get a parent that
hashes them, level by level until one is left; the sources' nodes are joined likewise
into the root. With the few siblings on its way up, a document can be checked against
the root alone.

Parents are computed by Spark, one row per parent. To check copies, the
hash state of a parent is kept from just before each child. A changed child then
resumes from its own state, and only it and the siblings to its right are hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sparkworks.llm.common import materialize
from sparkworks.operators.ordered import sequence_position

CHILDREN = 16
STEP = "struct<slot:int,children:array<string>>"


def leaf(text: Column) -> Column:
    """Hash of a document with the given text: its fields, each with its length."""
    fields = [*map(F.col, ["doc_id", "source", "lang", "n_chars"]), text]
    spelt = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in fields]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in spelt]), 256)


def _digest(children: Column) -> Column:
    # A tree of one leaf has no parent.
    return F.when(F.col("nodes") > 1, F.sha2(F.array_join(children, ""), 256)).otherwise(children[0])


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Parents of trees, level by level: tree, position, digest, children, and how many
    nodes and parents the tree has there. ``nodes`` has tree, position, digest and nodes."""
    levels = []
    while True:
        parents = (nodes.groupBy("tree", F.expr(f"position div {CHILDREN}").alias("up"))
                   .agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("c"), F.first("nodes").alias("nodes"))
                   .select("tree", F.col("up").alias("position"), F.col("c.digest").alias("children"), "nodes",
                           F.expr(f"(nodes + {CHILDREN - 1}) div {CHILDREN}").alias("parents")))
        levels.append(materialize(parents.withColumn("digest", _digest(F.col("children"))), "manifest-level"))
        nodes = levels[-1].where("parents > 1").select("tree", "position", "digest", F.col("parents").alias("nodes"))
        if nodes.isEmpty():
            return levels


def _step() -> Column:
    """The way from a node to its parent, whose row has been joined; none from a lone leaf."""
    step = F.array(F.struct(F.col("slot"), F.col("children")).cast(STEP))
    return F.when(F.col("nodes") > 1, step).otherwise(F.array().cast(f"array<{STEP}>"))


def _ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest parents with ``above``, the steps from each to the root, nearest first.
    ``tops`` has these steps and the digest (``subroot``) for the top of each tree."""
    known = None
    for level in reversed(levels):
        found = level.where("parents = 1").join(tops, "tree")
        if known is not None:
            higher = known.select("tree", F.col("position").alias("up"), "children", "nodes", "above", "subroot")
            lower = level.where("parents > 1").select(
                "tree", "position", F.col("children").alias("own"), F.col("nodes").alias("n"), "parents", "digest",
                F.expr(f"position div {CHILDREN}").alias("up"), F.expr(f"position % {CHILDREN}").alias("slot"))
            found = found.unionByName(lower.join(higher, ["tree", "up"]).select(
                "tree", "position", F.col("own").alias("children"), F.col("n").alias("nodes"), "parents", "digest",
                F.concat(_step(), "above").alias("above"), "subroot"))
        known = found
    return known


def states(children: list[str]) -> list:
    """The hash state of a parent before each of its children, and after the last."""
    kept = [hashlib.sha256()]
    for child in children:
        kept.append(kept[-1].copy())
        kept[-1].update(child.encode())
    return kept


def resume(state, child: str, right: str) -> str:
    """The parent's hash with another child in the place that ``state`` was kept for."""
    state = state.copy()
    state.update((child + right).encode())
    return state.hexdigest()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            leaves = [d["leaf"] for d in row["docs"]]
            way = [(states(s["children"][:s["slot"]])[-1], "".join(s["children"][s["slot"] + 1:])) for s in row["above"]]
            beside = "".join(c for s in row["above"] for i, c in enumerate(s["children"]) if i != s["slot"])
            own = states(leaves)
            for i, doc in enumerate(row["docs"]):
                right = "".join(leaves[i + 1:])
                node = doc["received"] or doc["leaf"]
                if row["nodes"] > 1:
                    node = resume(own[i], node, right)
                for state, rest in way:
                    node = resume(state, node, rest)
                proof = hashlib.sha256(("".join(leaves[:i]) + right + beside).encode()).hexdigest()
                out.append((doc["doc_id"], doc["leaf"], row["subroot"], proof, node))
        columns = zip(*out) if out else [[]] * 5
        types = [pa.int64(), *[pa.string()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def check_copies(docs: DataFrame, received: Column) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each text against it.

    ``received`` gives the copy's text from the columns of ``docs``. Returns per
    document its leaf, its source's subroot, the root, the hash of its proof (the siblings
    on its way up), the root that the copy leads to, and whether that is the same.

    Leaves are ordered by doc_id, nulls first, and sources by their bytes, null first;
    null fields hash as ``-``. Repeated rows are leaves of their own. No documents give no
    rows. Other columns are ignored. A source may hold any share of the documents.
    """
    named = docs.select(F.col("doc_id").cast("long"), "source", "lang", "n_chars", "text", received.alias("received"))
    copy = leaf(F.col("received"))
    leaves = named.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf(F.col("text")).alias("leaf"),
        F.when(~F.col("text").eqNullSafe(F.col("received")), copy).alias("received"))
    placed = materialize(
        sequence_position(leaves, ["tree"], ["doc_id", "leaf"], "position", total_col="nodes")
        .withColumn("position", F.col("position") - 1), "manifest-leaves")
    if placed.isEmpty():
        return placed.selectExpr("doc_id", "leaf", "leaf subroot", "leaf root", "leaf proof_sha256", "leaf folded_root",
                                 "true verified")
    levels = _levels(placed.withColumnRenamed("leaf", "digest"))
    subroots = levels[0].where("parents = 1")
    for level in levels[1:]:
        subroots = subroots.union(level.where("parents = 1"))
    # One tree over the sources, in their order.
    sources = sequence_position(subroots.select(F.col("tree").alias("source"), "digest"), [], ["source"], "position",
                                total_col="nodes")
    sources = materialize(sources.select(F.lit("").alias("tree"), F.col("position") - 1, "digest", "nodes", "source")
                          .toDF("tree", "position", "digest", "nodes", "source"), "manifest-sources")
    top = _levels(sources)
    root = top[-1].first()["digest"]
    nothing = F.array().cast(f"array<{STEP}>")
    above = _ways_up(top, docs.sparkSession.createDataFrame([("",)], "tree string").select(
        "tree", nothing.alias("above"), F.lit(root).alias("subroot")))
    tops = (sources.select("source", "digest", F.expr(f"position div {CHILDREN}").alias("position"),
                           F.expr(f"position % {CHILDREN}").alias("slot"))
            .join(above.drop("digest", "tree", "subroot"), "position")
            .select(F.col("source").alias("tree"), F.concat(_step(), "above").alias("above"), F.col("digest").alias("subroot")))
    ways = _ways_up(levels, materialize(tops, "manifest-tops")).select("tree", F.col("position").alias("up"), "nodes", "above", "subroot")
    members = placed.groupBy("tree", F.expr(f"position div {CHILDREN}").alias("up")).agg(
        F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf", "received"))).alias("docs"))
    folded = members.join(ways, ["tree", "up"]).drop("tree", "up").mapInArrow(
        _fold, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return folded.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
