"""Passages that repeat word for word inside otherwise different documents.

Every run of ``LEAST`` words, wherever it starts, counts as a paragraph. Its MinHash is
the smallest code of the ``SHINGLE``-word runs in it, so equal paragraphs always share
one, and neighbouring paragraphs mostly have the same: few words of a text are such
anchors. Where an anchor is found in several documents, the words around it are
compared with those in the first document, which gives the exact ends of the passage.
Runs of ``LEAST`` words around it that the first document lacks are matched among the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from sparkworks.llm.common import held, materialize
from sparkworks.llm.words import MIX, codes_of_texts, in_parts

LEAST = 50
SHINGLE = 25
#: Shingles in a paragraph; anchors of one passage are at most this many words apart.
REACH = LEAST - SHINGLE + 1
COMMON = 10_000


#: For each code point up to the last white space, and one more for all others, whether it is white space.
WHITE = np.array([chr(i).isspace() for i in range(0x3002)])


def word_bounds(text: str) -> np.ndarray:
    """Start and end of each word, as ``str.split`` finds them."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    inside = np.concatenate(([False], ~WHITE[np.minimum(points, len(WHITE) - 1)], [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32).reshape(-1, 2)


def run_codes(words: np.ndarray) -> np.ndarray:
    """A code for each run of ``SHINGLE`` words, put together from runs of 1, 2, 4, ... words."""
    n, width, done, part = len(words) - SHINGLE + 1, 1, 0, words
    codes = np.zeros(n, np.uint64)
    while True:
        if SHINGLE & width:
            codes = (codes ^ part[done:done + n]) * MIX
            codes ^= codes >> np.uint64(31)
            done += width
        if done == SHINGLE:
            return codes
        part = (part[:-width] * MIX ^ part[width:]) * MIX
        part ^= part >> np.uint64(29)
        width *= 2


def running(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = choose(values[:-step], values[step:])
        reach += step
    return values


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the runs that are the MinHash of a paragraph around them."""
    if len(words) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = run_codes(words)
    least = running(np.minimum, codes, REACH)
    edge = np.zeros(REACH - 1, np.uint64)
    place = np.flatnonzero(running(np.maximum, np.concatenate((edge, least, edge)), REACH) == codes)
    # Where a few words are said over and over, the same runs come again and again: some of them do.
    code, block = codes[place], place // REACH
    needed = np.ones(len(place), bool)
    needed[1:-1] = (code[1:-1] != code[:-2]) | (code[1:-1] != code[2:]) | (block[1:-1] != block[:-2])
    return place[needed], code[needed]


def found_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``place`` (in words) and ``code`` of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("passages")
        for batch in batches:
            for part in in_parts(batch):
                found = [anchors(words) for words in codes_of_texts(part["text"].to_pylist())]
                row = np.repeat(np.arange(part.num_rows), [len(p) for p, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)),
                     pa.array(np.concatenate([p for p, _ in found]).astype(np.int32)),
                     pa.array(np.concatenate([c for _, c in found]).view(np.int64))],
                    ["doc_id", "text_hash", "place", "code"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, place int, code long")


def surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``REACH`` words before and after each wanted anchor, nearest first.

    ``around`` holds their codes (0 beyond the text), ``starts`` where the passage would
    start in the text with 0, 1, ... words more before the anchor, ``ends`` likewise.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(REACH + 1)
        for part in (part for batch in batches for part in in_parts(batch)):
            doc_ids, hashes, texts, wanted = (part[c].to_pylist() for c in ("doc_id", "text_hash", "text", "places"))
            for doc_id, text_hash, text, places, words in zip(doc_ids, hashes, texts, wanted, codes_of_texts(texts)):
                bounds = word_bounds(text)
                words, places = words.astype(np.uint32) | np.uint32(1), np.unique(places)
                for k in range(0, len(places), 4096):
                    place = places[k:k + 4096, None]
                    before, after = place - steps, place + SHINGLE - 1 + steps
                    inside = np.hstack((before[:, 1:] >= 0, after[:, 1:] < len(words)))
                    before, after = np.maximum(before, 0), np.minimum(after, len(words) - 1)
                    around = np.where(inside, words[np.hstack((before[:, 1:], after[:, 1:]))], 0).astype(np.uint32)
                    n = len(place)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id] * n, pa.int64()), pa.array([text_hash] * n, pa.int64()),
                         pa.array(place.ravel().astype(np.int32)), *[pa.array([x.tobytes() for x in rows], pa.binary())
                                                   for rows in (around, bounds[before, 0], bounds[after, 1])]],
                        ["doc_id", "text_hash", "place", "around", "starts", "ends"])

    return (docs.join(wanted, "text_hash").select("doc_id", "text_hash", "text", "places")
            .mapInArrow(run, "doc_id long, text_hash long, place int, around binary, starts binary, ends binary"))


def compared(pairs: DataFrame) -> DataFrame:
    """How far each anchor's surroundings equal those of its first document.

    Runs of ``LEAST`` words around the anchor that the first document lacks come as rows of
    their own, with a ``run`` code that is the same wherever the same run stands.
    """
    most = LEAST - SHINGLE  # words of a run outside the anchor

    def grown(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Codes of the anchor with 0, 1, ... of the words beside it."""
        steps = [codes]
        for k in range(most):
            code = (steps[-1] ^ words[:, k]) * MIX
            steps.append(code ^ code >> np.uint64(29))
        return np.stack(steps, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = {c: np.frombuffer(b"".join(batch[c].to_pylist()), kind).reshape(batch.num_rows, -1) for c, kind in (
                ("around", np.uint32), ("first_around", np.uint32), ("starts", np.int32), ("ends", np.int32), ("first_starts", np.int32))}
            reach = lambda same: [np.logical_and.accumulate(x, axis=1).sum(axis=1) for x in np.hsplit(same, 2)]
            inside = table["around"] > 0
            before, after = reach((table["around"] == table["first_around"]) & inside)
            place, row = batch["place"].to_numpy(), np.arange(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in KEYS], *[pa.array(x.astype(np.int64)) for x in (
                    place - before, place + SHINGLE + after, table["starts"][row, before], table["ends"][row, after],
                    table["first_starts"][row, before])], pa.nulls(batch.num_rows, pa.int64())], [*KEYS, *SPAN, "run"])

            lead, tail = np.arange(most + 1), most - np.arange(most + 1)
            within = lambda left, right: (lead <= left[:, None]) & (tail <= right[:, None])
            row, lead = np.nonzero(within(*reach(inside)) & ~within(before, after))
            tail, words = most - lead, table["around"].astype(np.uint64)
            left, right = (grown(batch["code"].to_numpy().view(np.uint64), x) for x in np.hsplit(words, 2))
            codes = (left[row, lead] * MIX ^ right[row, tail]) * MIX + lead.astype(np.uint64)
            none = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].take(pa.array(row)) for c in KEYS[:2]], none, none, *[pa.array(x.astype(np.int64)) for x in (
                    place[row] - lead, place[row] + SHINGLE + tail, table["starts"][row, lead], table["ends"][row, tail])],
                 none, pa.array(codes.view(np.int64))], [*KEYS, *SPAN, "run"])

    return pairs.mapInArrow(run, ", ".join(f"{c} long" for c in (*KEYS, *SPAN, "run")))


KEYS = ("doc_id", "text_hash", "kept_doc_id", "kept_hash")
SPAN = ("first_word", "last_word", "start", "end", "kept_start")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``LEAST`` words or more that an earlier document of ``docs`` has too.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash`` (of text and
    id), ``start`` and ``length`` in characters, ``n_words``, ``kept_doc_id`` and
    ``kept_start`` (where it stays). Case and white space do not matter. The earliest is the
    document with the smallest doc_id; those without one come last. What a document repeats
    of itself stays. Rows with the same id and text are one document. A passage shared with
    several documents may come in parts that overlap. Null, empty and shorter texts have none.
    """
    return shared_passages(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text", F.col("doc_id").cast("long")).alias("text_hash"), "text"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """``repeated_passages`` of documents that have a ``text_hash`` of their own each."""
    found = materialize(found_anchors(docs), "anchors")
    shared = (found.groupBy("code").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
              .where("a <> b").select("code"))
    shared = materialize(found.join(shared, "code"), "shared-anchors")
    wanted = materialize(shared.groupBy("text_hash").agg(F.collect_set("place").alias("places")), "anchored-documents")
    around = surroundings(docs, wanted).drop("doc_id")
    around = materialize(shared.join(around, ["text_hash", "place"]), "surroundings")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "place")
    first = around.groupBy("code").agg(F.min_by(F.struct("doc_id", "text_hash", "around", "starts"), order).alias("first"))
    pairs = (around.join(first, "code").where(F.col("text_hash") != F.col("first.text_hash"))
             .select("doc_id", "text_hash", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.text_hash").alias("kept_hash"),
                     "place", "code", "around", "starts", "ends", F.col("first.around").alias("first_around"),
                     F.col("first.starts").alias("first_starts")))
    parts = materialize(compared(pairs).distinct(), "compared-passages")
    # Runs that an anchor's first document lacks have a first document of their own.
    runs = parts.where("run IS NOT NULL").drop("kept_doc_id", "kept_hash", "kept_start")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "first_word")
    owners = (runs.groupBy("run").agg(F.min_by(F.struct("doc_id", "text_hash", "start"), order).alias("first"), F.count("*").alias("n"),
                                      F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a <> b"))
    owners = materialize(owners.select("run", "first", "n"), "run-owners")
    # Runs with more than one in COMMON of all rows number fewer than that: they are broadcast, so none lands in one task.
    common, n = F.col("n") * COMMON, runs.count()
    marked = runs.join(F.broadcast(owners.where(common > n).drop("n")), "run", "left")
    later = (marked.where("first IS NOT NULL")
             .unionByName(marked.where("first IS NULL").drop("first").join(owners.where(common <= n).drop("n"), "run"))
             .where(F.col("text_hash") != F.col("first.text_hash"))
             .withColumns({"kept_doc_id": F.col("first.doc_id"), "kept_hash": F.col("first.text_hash"), "kept_start": F.col("first.start")}))
    parts = parts.where("run IS NULL").select(*KEYS, *SPAN).union(later.select(*KEYS, *SPAN)).distinct()
    # Anchors of one passage give parts that overlap or touch: join them up.
    passage = Window.partitionBy(*KEYS).orderBy("first_word", "last_word")
    reached = F.max("last_word").over(passage.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("new", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("new").over(passage.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEYS, "part").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"),
                                        (F.max("last_word") - F.min("first_word")).alias("n_words"),
                                        F.min_by("kept_start", "first_word").alias("kept_start"))
            .where(F.col("n_words") >= LEAST)
            .groupBy("doc_id", "text_hash", "start", "length", "n_words")
            .agg(F.min(F.struct(F.col("kept_doc_id").isNull(), "kept_doc_id", "kept_hash", "kept_start")).alias("kept"))
            .select("doc_id", "text_hash", "start", "length", "n_words", "kept.kept_doc_id", "kept.kept_start"))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given (start, length) parts, which may overlap."""
    kept, done = [], 0
    for start, length in sorted(spans):
        if start > done:
            kept.append(text[done:start])
        done = max(done, start + length)
    return "".join([*kept, text[done:]])


@F.pandas_udf(StringType())
def cut_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else without_spans(t, [(x["start"], x["length"]) for x in s])
                      for t, s in zip(text, spans)], dtype=object)
