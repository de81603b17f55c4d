"""SimHash near-duplicates through a covering code.

A covering code is a set of anchor words such that every word lies within a
small radius of one. Two fingerprints that differ in ``d`` bits have a word
halfway between them, within half the threshold of both; that word's anchor is
then within the covering radius plus half the threshold of both. So each fingerprint
is sent to every anchor within that reach, and comparing the fingerprints that
meet at an anchor finds every pair: the search is exact.

The anchors are pairs of words of the binary Golay code, which covers 23 bits
with radius 3 and no overlap. They take 46 of the 64 bits, giving 2^24 anchors;
comparisons use all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from sparkworks.llm.common import held, materialize, text_bytes
from sparkworks.llm.components import connected_components

HASH_SEED = 42
BLOCK = 23
GOLAY_POLYNOMIAL = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SHINGLES_AT_ONCE = 1 << 20
# Anchors with more fingerprints than this are searched by shared neighbours.
SMALL_ANCHOR = 48


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[k:k + SHINGLES_AT_ONCE].tolist(), ends[k:k + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``code`` of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("simhash")
        for batch in batches:
            codes = np.array([fingerprint(x, shingle) for x in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(codes.view(np.int64))],
                ["doc_id", "text_hash", "code"])
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(run, "doc_id long, text_hash long, code long"))


class GolayAnchors:
    """Nearest code word of each 23-bit word, by the word's remainder."""

    def __init__(self):
        remainders = [1 << i for i in range(BLOCK)]
        for i, r in enumerate(remainders):
            for bit in range(BLOCK - 1, 10, -1):
                if r >> bit & 1:
                    r ^= GOLAY_POLYNOMIAL << (bit - 11)
            remainders[i] = r
        self.remainder = np.zeros(1 << BLOCK, np.int16)
        for i, r in enumerate(remainders):
            self.remainder[1 << i:2 << i] = self.remainder[:1 << i] ^ r
        self.error = np.zeros(1 << 11, np.int64)
        for weight in (1, 2, 3):
            for bits in combinations(range(BLOCK), weight):
                word = sum(1 << b for b in bits)
                self.error[self.remainder[word]] = word

    def nearest(self, words: np.ndarray) -> np.ndarray:
        return words ^ self.error[self.remainder[words]]


def flips(n_bits: int, most: int) -> np.ndarray:
    """All masks over ``n_bits`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for k in range(most + 1)
                     for bits in combinations(range(n_bits), k)], np.uint64)


def replicate(codes: np.ndarray, anchors: GolayAnchors, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code with every anchor in its reach, as (anchor, code)."""
    near = (codes.view(np.uint64)[:, None] ^ masks).view(np.int64)
    low, high = near & (1 << BLOCK) - 1, near >> BLOCK & (1 << BLOCK) - 1
    found = np.sort(anchors.nearest(low) | anchors.nearest(high) << BLOCK, axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return found[new], np.repeat(codes, new.sum(1))


def links_of_many(codes: np.ndarray, masks: np.ndarray) -> list[np.ndarray]:
    """Links that connect the same codes as all close pairs do, without listing the pairs.

    Codes that share a neighbour are close to each other, so those around one
    neighbour are linked to the first of them.
    """
    out, parts = [], 1 + len(codes) * len(masks) // (1 << 22)
    for part in range(parts):
        near = codes.view(np.uint64)[:, None] ^ masks
        row, column = np.nonzero(near % np.uint64(parts) == part)
        keys, own = near[row, column], codes[row]
        order = np.lexsort((own, keys))
        keys, own = keys[order], own[order]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        centre = own[np.maximum.accumulate(np.where(first, np.arange(len(own)), 0))]
        pairs = np.stack([centre[~first], own[~first]], 1)
        out.append(np.unique(pairs, axis=0))
    return out


def compare(anchor: np.ndarray, codes: np.ndarray, most: int, masks: np.ndarray) -> np.ndarray:
    """Links among codes that meet at an anchor; rows are sorted by anchor."""
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    sizes = np.diff(np.append(starts, len(anchor)))
    found = []
    for k in np.flatnonzero(sizes > SMALL_ANCHOR):
        found += links_of_many(codes[starts[k]:starts[k] + sizes[k]], masks)
    few = np.repeat(sizes <= SMALL_ANCHOR, sizes)
    anchor, codes = anchor[few], codes[few]
    for step in range(1, SMALL_ANCHOR):
        same = np.flatnonzero(anchor[step:] == anchor[:-step])
        if not len(same):
            break
        a, b = codes[same], codes[same + step]
        close = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)) <= most
        found.append(np.stack([a[close], b[close]], 1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``u``, ``v`` that join distinct codes differing in at most ``max_bits`` bits.

    Every close pair is connected by the links; where many codes crowd around an
    anchor, some pairs are connected through a third code close to both.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    half = max_bits // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, masks = GolayAnchors(), flips(2 * BLOCK, half)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in replicate(batch["code"].to_numpy(), anchors, masks)], ["anchor", "code"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = flips(64, half)
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([batch["anchor"].to_numpy(), batch["code"].to_numpy()])], 1)
            cut = np.searchsorted(rows[0], rows[0, -1])  # the last anchor may go on in the next batch
            held, rows = rows[:, cut:], rows[:, :cut]
            yield as_batch(compare(rows[0], rows[1], max_bits, masks))
        if held.size:
            yield as_batch(compare(held[0], held[1], max_bits, masks))

    def as_batch(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    return (codes.mapInArrow(spread, "anchor long, code long")
            .repartition("anchor").sortWithinPartitions("anchor", "code")
            .mapInArrow(meet, "u long, v long"))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``code`` and ``component_id`` of each row."""
    coded = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(coded.select("code").distinct(), max_bits))
    linked = groups.withColumnRenamed("node", "code").join(firsts, "code")
    named = (linked.join(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
             .select("code", "component", "component_id"))
    classes = (firsts.join(named, "code", "left")
               .select("code", F.coalesce("component", "code").alias("component"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    return coded.join(classes, "code")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id that chains of links of at most
    ``max_bits`` differing bits reach. Null and empty texts have fingerprint zero
    and link like any other. Rows with a null doc_id are grouped too; a group
    without any doc_id has a null component_id. Other columns are ignored.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: one row of each group stays, columns unchanged.

    The row with the group's smallest doc_id stays; where several rows carry that
    id, one of them. Rows without a doc_id stay only if their whole group has none.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash").alias("key")
    kept = (_grouped(docs, shingle, max_bits).groupBy("component", key).agg(F.count("*").alias("copies"))
            .groupBy("component").agg(F.min(F.struct("key", "copies")).alias("kept"))
            .select(F.col("kept.key.doc_id").alias("kept_id"), F.col("kept.key.text_hash").alias("kept_hash"),
                    F.col("kept.copies").alias("kept_copies")))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = (row.join(kept, F.col("row.doc_id").cast("long").eqNullSafe(F.col("kept_id"))
                      & (F.xxhash64("row.text") == F.col("kept_hash"))))
    once = found.where("kept_copies = 1").select("row.*")
    repeated = (found.where("kept_copies > 1").groupBy("kept_id", "kept_hash")
                .agg(F.first("row").alias("row")).select("row.*"))
    return once.union(repeated)
