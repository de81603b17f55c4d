"""Importance resampling: draw the documents that look most like a target corpus.

Words and word pairs are hashed into buckets. A bucket's gain tells how much more
often the target uses it than the documents do; a document's weight is the mean gain
of its features, and random noise turns the highest scores into a weighted draw.

Texts are counted many at a time: joined with a separator between them, one regular
expression finds all words, and a search of the words' positions among the texts'
offsets tells where one text ends, so that no pair reaches into the next.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkworks.llm.common import materialize, text_bytes
from sparkworks.operators.ordered import sequence_position

# ASCII letters and digits, lower-cased, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NOT_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes of text counted at once; a longer text is cut between words.
AT_ONCE = 1 << 20


def parts(texts: list[bytes]) -> Iterator[tuple[int, bytes, bool]]:
    """Each text as (its index, lower-cased part, whether it goes on from the part before).

    A part that goes on begins with the last word before it, for the pair of the two.
    """
    for i, text in enumerate(texts):
        text, start, last = text.lower(), 0, b""
        while True:
            gap = NOT_WORD.search(text, start + AT_ONCE)
            end = gap.start() if gap else len(text)
            part = last + text[start:end]
            yield i, part, bool(last)
            if end == len(text):
                break
            start, word = end, WORD.search(part[::-1])
            last = word[0][::-1] if word else b""


def chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Parts of texts joined by zero bytes, about AT_ONCE bytes each: the parts' text
    indexes, offsets and going-on marks, and the joined bytes."""
    batch, size = [], 0
    for part in parts(texts):
        if batch and size + len(part[1]) > AT_ONCE:
            yield _joined(batch)
            batch, size = [], 0
        batch.append(part)
        size += len(part[1]) + 1
    if batch:
        yield _joined(batch)


def _joined(batch: list[tuple[int, bytes, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    index, text, goes_on = zip(*batch)
    offsets = np.cumsum([0, *[len(t) + 1 for t in text[:-1]]])
    return np.array(index), offsets, np.array(goes_on), b"\0".join(text)


def features(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' features as arrays of (text index, bucket), chunk by chunk."""
    for index, offsets, goes_on, joined in chunks(texts):
        found = list(WORD.finditer(joined))
        if not found:
            continue
        starts = np.fromiter(map(re.Match.start, found), np.int64, len(found))
        words = list(map(re.Match.group, found))
        part = np.searchsorted(offsets, starts, side="right") - 1
        single = list(map(crc32, words))
        pair = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, len(words) - 1)
        # The first word of a part that goes on has been counted with the part before.
        first = np.diff(part, prepend=-1) != 0
        new = ~(first & goes_on[part])
        same = part[1:] == part[:-1]
        yield (np.concatenate((index[part[new]], index[part[1:][same]])),
               np.concatenate((np.array(single, np.int64)[new], pair[same])) % buckets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the ``text`` column of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in features(text_bytes(batch["text"]), buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])
    counts = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # At most one row per bucket.
        counts[bucket] = n
    return counts


def noise(seed: int, doc_id: int | None) -> int:
    """Fixed Gumbel noise of a document, in thousandths."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
             seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Returns every document's doc_id, n_features, weight, score and rank (1, 2, 3... by
    descending score, ties to the smaller doc_id; null if not drawn).

    A null text counts as empty; a text without words has weight 0. Repeated rows are
    ranked one after the other. Other columns are ignored. Each row's score depends on
    the counts over all rows and on its doc_id, not on how rows are spread.
    """
    s, t = bucket_counts(docs, buckets), bucket_counts(target, buckets)
    all_s, all_t = float(s.sum() + buckets), float(t.sum() + buckets)
    gains = np.array([math.floor(1000 * math.log((b + 1.0) * all_s / ((a + 1.0) * all_t)))
                      for a, b in zip(s.tolist(), t.tolist())], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros((2, len(batch)), np.int64)
            for text, bucket in features(text_bytes(batch["text"]), buckets):
                n += np.bincount(text, minlength=len(batch))
                total += np.bincount(text, gains[bucket], len(batch)).astype(np.int64)
            weight = total // np.maximum(n, 1)
            scores = weight + np.array([noise(seed, i) for i in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), pa.array(weight), pa.array(scores)],
                ["doc_id", "n_features", "weight", "score"])

    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_features long, weight long, score long"), "resampling-scores")
    # w words make w features and w - 1 pairs.
    enough = F.col("n_features") >= 2 * min_words - 1 if min_words > 0 else F.lit(True)
    ranked = sequence_position(scored.where(enough).withColumn("_low", -F.col("score")), [], ["_low", "doc_id"],
                               "rank", total_col="_n").drop("_low")
    drawn = F.col("rank") <= F.floor(F.col("_n") * percent / 100)
    return (ranked.withColumn("rank", F.when(drawn, F.col("rank"))).drop("_n")
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))))
