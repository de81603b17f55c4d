"""Near-duplicate paragraphs across a corpus, by MinHash banding.

A paragraph is a line of at least ``min_words`` words. Its word shingles give a
MinHash signature cut into bands; paragraphs that share a band are candidates, and
the exact Jaccard similarity of their shingle sets decides. Similar paragraphs form
clusters by connected components, and every paragraph but the first of its cluster
counts as repeated. Equal paragraphs are one class throughout, so copies cost nothing.
Passages that repeat in the middle of other text are found in what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkworks.llm.common import held, materialize
from sparkworks.llm.components import connected_components
from sparkworks.llm.passages import cut_spans, shared_passages
from sparkworks.llm.words import MIX, in_parts, word_codes
from sparkworks.sources.tables import bucketed

SHINGLE = 5
#: Larger buckets are compared in blocks of about this many paragraphs.
BLOCK = 4096


def tune_bands(similarity: float, recall: float = 0.999, rows: int = 3) -> int:
    """Bands of ``rows`` hashes that make a pair at ``similarity`` collide with chance ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def shingle_codes(words: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each run of ``SHINGLE`` words, repeats included, of each paragraph.

    Paragraph ``i`` has ``counts[i]`` codes in ``words`` from ``firsts[i]`` on; a shorter one is a
    single run. Returns the codes of all paragraphs and where those of each one start.
    """
    codes, beyond = np.zeros(len(words), np.uint64), np.append(words, np.zeros(SHINGLE, np.uint64))
    for k in range(SHINGLE):
        codes = (codes ^ beyond[k:k + len(words)]) * MIX
    for i in np.flatnonzero(counts < SHINGLE):
        code = np.zeros(1, np.uint64)
        for k in range(counts[i]):
            code = (code ^ words[firsts[i] + k]) * MIX
        codes[firsts[i]] = code[0]
    sizes = np.maximum(counts - SHINGLE + 1, 1)
    starts = np.cumsum(sizes) - sizes
    codes = codes[np.repeat(firsts - starts, sizes) + np.arange(sizes.sum())]
    return codes ^ codes >> np.uint64(29), starts


class Lines:
    """All lines of some texts: ``row`` (of the text), ``number`` in it, ``start`` and ``length`` there.

    ``words`` has the word codes of all of them, a line's ``n_words`` from ``first_word`` on.
    ``first`` is each text's first line.
    """

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        joined, counts = "\n".join(texts), np.array([t.count("\n") + 1 for t in texts])
        self.words, ends = word_codes(joined)
        self.n_words = np.diff(ends, prepend=0)
        self.first_word = ends - self.n_words
        self.first, self.row = np.cumsum(counts) - counts, np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(ends)) - self.first[self.row]
        self.length = np.fromiter(map(len, joined.split("\n")), np.int64, len(ends))
        start = np.cumsum(self.length + 1) - self.length - 1
        self.start = start - start[self.first][self.row]


def signed(texts: DataFrame, min_words: int, bands: int, rows: int = 3) -> DataFrame:
    """Every paragraph of ``texts`` with the code of its words and its band keys."""
    factors = np.random.default_rng(1).integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("paragraphs")
        for part in (part for batch in batches for part in in_parts(batch)):
            lines = Lines(part["text"].to_pylist())
            found = np.flatnonzero(lines.n_words >= min_words)
            if not len(found):
                continue
            firsts, counts = lines.first_word[found], lines.n_words[found]
            code = [xxhash.xxh3_64_intdigest(lines.words[a:a + n]) - 2**63 for a, n in zip(firsts.tolist(), counts.tolist())]
            codes, starts = shingle_codes(lines.words, firsts, counts)
            keys = np.zeros((len(found), bands), np.uint64)
            for i, factor in enumerate(factors):
                least = np.minimum.reduceat(codes * factor, starts)
                keys[:, i // rows] = (keys[:, i // rows] ^ least) * MIX + np.uint64(i)
            row = pa.array(lines.row[found])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(row), part["text_hash"].take(row),
                 *[pa.array(x, pa.int64()) for x in (lines.number[found], lines.start[found], lines.length[found], counts, code)],
                 pa.ListArray.from_arrays(np.arange(len(found) + 1) * bands, keys.view(np.int64).ravel())], [*COLUMNS, "bands"])

    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in COLUMNS) + ", bands array<long>")


COLUMNS = ("doc_id", "text_hash", "number", "start", "length", "n_words", "code")


def stored_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` (of text and id) and ``text`` of each document, in buckets by that hash.

    Every later step that needs texts again reads them in place instead of shuffling them.
    """
    return bucketed(docs.select(F.col("doc_id").cast("long"), row_hash("text", "doc_id").alias("text_hash"), "text"), "text_hash")


def row_hash(text: str, doc_id: str) -> Column:
    return F.xxhash64(text, F.col(doc_id).cast("long"))


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Distinct shingle codes, in order, of the wanted paragraphs (``text_hash``, ``number``, ``code``)."""
    by_doc = materialize(wanted.groupBy("text_hash").agg(F.collect_list(F.struct("number", "code")).alias("wanted")),
                         "candidate-documents")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in in_parts(batch)):
            lines, (number, code) = Lines(part["text"].to_pylist()), part["wanted"].flatten().flatten()
            line = np.repeat(lines.first, pc.list_value_length(part["wanted"]).to_numpy()) + number.to_numpy()
            codes, starts = shingle_codes(lines.words, lines.first_word[line], lines.n_words[line])
            owner = np.repeat(np.arange(len(line)), np.diff(starts, append=len(codes)))
            sets = np.unique(owner.astype(np.uint64) << np.uint64(32) | codes & np.uint64(2**32 - 1))
            ends = np.searchsorted(sets, np.arange(len(line) + 1, dtype=np.uint64) << np.uint64(32))
            yield pa.RecordBatch.from_arrays(
                [code, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sets.astype(np.uint32).view(np.int32)))],
                ["code", "shingles"])

    return texts.join(by_doc, "text_hash").select("text", "wanted").mapInArrow(run, "code long, shingles array<int>")


def similar(place: np.ndarray, component: np.ndarray, sizes: np.ndarray, values: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all pairs in one place of at least that Jaccard similarity do.

    Set ``i`` has the next ``sizes[i]`` of the ascending ``values``. The sets of a place stand together;
    those of one ``component`` are connected already. All places take their next set at once
    and compare it with their later ones, until a place's sets are all connected.
    """
    order = np.lexsort((component, place))
    new = (np.diff(place[order], prepend=-1) != 0) | (np.diff(component[order], prepend=component[order[:1]]) != 0)
    group = np.empty(len(place), np.int64)
    group[order] = np.cumsum(new) - 1
    row, found = np.arange(len(place)), [np.zeros((2, 0), np.int64)]
    while True:
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        counts = np.diff(starts, append=len(place))
        open_ = np.repeat(np.minimum.reduceat(group, starts) < np.maximum.reduceat(group, starts), counts) if len(place) else []
        if not np.any(open_):
            return tuple(np.concatenate(found, axis=1))
        values = values[np.repeat(open_, sizes)]
        place, group, row, sizes = place[open_], group[open_], row[open_], sizes[open_]
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        at = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(place)))
        keys = np.repeat(at, sizes).astype(np.uint64) << np.uint64(32) | values
        next_one = np.zeros(len(place), bool)
        next_one[starts] = True
        taken = np.repeat(next_one, sizes)
        looked_for = keys[taken]
        hit = looked_for[np.minimum(np.searchsorted(looked_for, keys), len(looked_for) - 1)] == keys
        common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
        mine = starts[at]
        close = np.flatnonzero((common >= least * (sizes + sizes[mine] - common)) & (group != group[mine]))
        close = close[np.unique(group[close], return_index=True)[1]]
        found.append(np.stack((row[mine[close]], row[close])))
        joined = np.arange(group.max() + 1)
        joined[group[close]] = group[mine[close]]
        group, values = joined[group], values[~taken]
        place, group, row, sizes = place[~next_one], group[~next_one], row[~next_one], sizes[~next_one]


def compared(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``u``, ``v`` between similar paragraphs that share ``bucket`` and ``block`` but not ``component``."""
    def solved(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        bucket, block, code, component, n = (rows[c].to_numpy() for c in ("bucket", "block", "code", "component", "n"))
        place = np.cumsum((np.diff(bucket, prepend=0) != 0) | (np.diff(block, prepend=0) != 0))
        values = pc.list_flatten(rows["shingles"]).to_numpy().view(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(code[x]) for x in similar(place, component, n, values, similarity)], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = [], None  # rows of the last place, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, block = batch["bucket"].to_numpy(), batch["block"].to_numpy()
            before = np.flatnonzero((bucket != bucket[-1]) | (block != block[-1]))
            begins = int(before[-1]) + 1 if len(before) else 0
            if begins or waiting and last != (bucket[0], block[0]):
                yield solved([*waiting, batch.slice(0, begins)])
                waiting = []
            waiting.append(batch.slice(begins))
            last = bucket[-1], block[-1]
        if waiting:
            yield solved(waiting)

    return (groups.join(sets, "code").select("bucket", "block", "code", "component", F.size("shingles").cast("long").alias("n"), "shingles")
            .repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(run, "u long, v long"))


def clustered(texts: DataFrame, marked: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every paragraph code that is similar to another.

    Buckets of over ``BLOCK`` paragraphs are first compared in blocks, which joins up most of
    what is alike. ``links_across`` finds the links that are still missing there.
    """
    keys = marked.select("code", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("code").alias("first"), F.max("code").alias("last"))
    shared = materialize(buckets.where("first <> last").select("band", "first"), "shared-bands")
    members = materialize(keys.join(shared.select("band"), "band").distinct(), "band-members")
    places = F.min(F.struct("text_hash", "number")).alias("place")
    wanted = (marked.drop("bands").join(members.select("code").distinct(), "code").groupBy("code").agg(places)
              .select("code", "place.*"))
    sets = materialize(shingle_sets(texts, wanted).dropDuplicates(["code"]), "shingle-sets")
    blocks = (members.groupBy("band").agg(F.count("*").alias("n")).join(shared, "band")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("long")))
    # Each block of a large bucket also gets the bucket's first paragraph, which ties the blocks together.
    spread = (members.join(blocks, "band")
              .select("band", F.pmod(F.xxhash64("code", "band"), "blocks").alias("block"), "code")
              .union(blocks.where("blocks > 1").select(
                  "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "first")).distinct())
    links = materialize(compared(spread.select(F.col("band").alias("bucket"), "block", "code", F.col("code").alias("component")),
                                 sets, similarity), "similar-paragraphs")
    found = connected_components(links)
    crowded = materialize(blocks.where("blocks > 1").select("band"), "crowded-bands")
    if crowded.isEmpty():
        return found
    placed = (members.join(crowded, "band").join(found.withColumnRenamed("node", "code"), "code", "left")
              .select("band", "code", F.coalesce("component", "code").alias("component")))
    apart = placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    left = materialize(placed.join(apart, "band").select("code", "component").distinct(), "crowded-paragraphs")
    return connected_components(links.union(links_across(left, sets, similarity)))


def links_across(left: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join up all similar paragraphs of ``left`` (``code``, ``component``), whatever their number.

    Similar sets share one of their rarest shingles: with ``n`` shingles, one of the
    ``n - similarity * n + 1`` rarest. So paragraphs are grouped by each of these. Within a
    group, the largest component is dealt out over blocks, and all others go to every block.
    """
    shingles = left.join(sets, "code").select("code", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket"))
    held_by = shingles.groupBy("bucket").agg(F.count("*").alias("held_by"))
    rarity = F.row_number().over(Window.partitionBy("code").orderBy("held_by", "bucket"))
    rare = materialize(shingles.join(held_by, "bucket").withColumn("rarity", rarity)
                       .where(F.col("rarity") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1)
                       .select("bucket", "code", "component"), "rare-shingles")
    groups = (rare.groupBy("bucket", "component").agg(F.count("*").alias("n"))
              .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                     F.ceil(F.sum("n") / BLOCK).cast("long").alias("blocks"), F.count("*").alias("components"))
              .where("components > 1"))
    own = F.array(F.pmod(F.xxhash64("code"), "blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return compared(rare.join(groups, "bucket").select(
        F.col("bucket").cast("long"), F.explode(F.when(F.col("component") == F.col("main"), own).otherwise(everywhere)).alias("block"),
        "code", "component"), sets, similarity)


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, min_words: int = SHINGLE) -> DataFrame:
    """Paragraphs of ``docs`` (``doc_id``, ``text``) that repeat an earlier one.

    Returns ``doc_id``, ``text_hash`` (of text and id), ``number`` (of the line, from
    0), ``start`` and ``length`` in characters, ``n_words``, ``kept_doc_id`` and
    ``kept_start`` (where the cluster's first paragraph stays) and ``cluster_size``. The
    first is the one with the smallest doc_id, then the earliest; rows without a doc_id
    come last. Repeated rows with the same id and text are treated alike. Null,
    empty and short texts have no paragraphs.
    """
    return repeated_lines(stored_texts(docs), similarity, min_words)


def repeated_lines(texts: DataFrame, similarity: float, min_words: int) -> DataFrame:
    marked = materialize(signed(texts, min_words, tune_bands(similarity)), "paragraphs")
    clusters = clustered(texts, marked, similarity)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "number", "start")
    placed = (marked.drop("bands").join(clusters.withColumnRenamed("node", "code"), "code", "left")
              .withColumn("cluster", F.coalesce("component", "code")))
    first = (placed.groupBy("cluster").agg(F.min(place).alias("kept"), F.count("*").alias("cluster_size"))
             .where("cluster_size > 1"))
    return (placed.join(first, "cluster").where(place != F.col("kept"))
            .select(*COLUMNS[:-1], F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"),
                    "cluster_size"))


def all_repeats(docs: DataFrame, similarity: float = 0.8, min_words: int = SHINGLE) -> DataFrame:
    """Repeated paragraphs of ``docs``, and passages repeated within the other ones.

    Returns ``doc_id``, ``start``, ``length``, ``n_words``, ``kept_doc_id``, ``kept_start``,
    ``kind`` (``paragraph`` or ``passage``) and ``text_hash``; see ``repeated_paragraphs`` and
    ``repeated_passages``.
    """
    texts = stored_texts(docs)
    repeats = materialize(repeated_lines(texts, similarity, min_words), "repeated-paragraphs")
    lines = materialize(repeats.groupBy("text_hash").agg(F.collect_set("number").alias("numbers")), "repeated-lines")
    blank = F.transform(F.split("text", "\n", -1), lambda line, n: F.when(
        F.array_contains("numbers", n.cast("long")), F.repeat(F.lit(" "), F.length(line))).otherwise(line))
    rest = texts.join(lines, "text_hash", "left").select(
        "doc_id", "text_hash", F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(blank, "\n")).alias("text"))
    columns = ["doc_id", "start", "length", "n_words", "kept_doc_id", "kept_start"]
    return (repeats.select(*columns, F.lit("paragraph").alias("kind"), "text_hash")
            .union(shared_passages(rest).select(*columns, F.lit("passage").alias("kind"), "text_hash")))


def without_repeats(docs: DataFrame, similarity: float = 0.8, min_words: int = SHINGLE) -> DataFrame:
    """``docs`` with repeated paragraphs and passages cut from ``text``; all rows and columns stay.

    A paragraph goes with its line break. ``n_chars``, if there is one, follows the new text.
    """
    length = F.col("length") + F.when(F.col("kind") == "paragraph", 1).otherwise(0)
    spans = materialize(all_repeats(docs, similarity, min_words).groupBy("text_hash").agg(
        F.collect_set(F.struct("start", length.alias("length"))).alias("spans")), "repeated-spans")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = (row.withColumn("text_hash", row_hash("row.text", "row.doc_id")).join(spans, "text_hash", "left")
              .select("row", "spans", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
                  cut_spans("row.text", "spans")).alias("new_text")))
    changed = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("new_text")).cast(
            docs.schema["n_chars"].dataType)
    return joined.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
