"""Packing tokenized documents into training sequences by minimum bin slack.

Each task packs the documents it reads. Whole sequences are cut from a document's
front; what remains of each document goes into a pool of lengths. To fill a
sequence, a subset-sum search over the pool (one bitset of reachable totals per
distinct length) picks the multiset of remainders that comes closest to the
sequence length, and reading the bitsets backwards gives how many of each length
it takes. The same choice is repeated while the pool has the lengths for it. Only
when no multiset fills a sequence exactly is one more remainder cut to close the gap.

A pool is solved whenever it holds ``POOL_TOKENS`` tokens, and what is left flows
into the next, so a task's memory is bounded and it pads its last sequence only.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from sparkworks.llm.common import text_bytes
from sparkworks.llm.tokens import WordEncoder

END_ID = (1).to_bytes(4, "little")
POOL_TOKENS = 1 << 23
PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
PIECES = ", ".join(f"{c} long" for c in PIECE_COLUMNS)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose total is the largest up to ``room``.

    ``counts`` maps each length to how many there are; longer lengths are preferred.
    """
    reach, steps, within = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies at once reach every count
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << length * part & within
            left -= part
            part *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += part
            total -= length * part
    return dict(taken)


class Packer:
    """Fills sequences of ``size`` tokens from documents given one by one."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.pooled = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Pieces of the sequences that a document fills alone; its rest is pooled."""
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            yield from self.place([(doc_id, start, ids[4 * start:4 * (start + self.size)], total)])
        if whole < total:
            self.pool[total - whole].append((doc_id, whole, ids[4 * whole:], total))
            self.pooled += total - whole

    def place(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def solve(self, last: bool) -> Iterator[tuple]:
        """Fill sequences until less than one is pooled, or nothing if ``last``."""
        while self.pooled >= self.size or last and self.pooled:
            longest = max(self.pool)
            counts = {n: len(p) for n, p in self.pool.items()}
            counts[longest] -= 1
            chosen = fullest(counts, self.size - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
            gap = self.size - sum(n * k for n, k in chosen.items())
            for _ in range(1 if gap else min(len(self.pool[n]) // k for n, k in chosen.items())):
                pieces = [self.take(n) for n, k in chosen.items() for _ in range(k)]
                if gap and self.pool:
                    doc_id, start, ids, total = self.take(max(self.pool))
                    pieces.append((doc_id, start, ids[:4 * gap], total))
                    rest = ids[4 * gap:]
                    self.pool[len(rest) // 4].append((doc_id, start + gap, rest, total))
                    self.pooled += len(rest) // 4
                yield from self.place(pieces)

    def take(self, length: int) -> tuple:
        same = self.pool[length]
        piece = same.pop()
        if not same:
            del self.pool[length]
        self.pooled -= length
        return piece


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    A document is its text's ids followed by id 1; a null or empty text is that
    id alone. Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each id is in
    exactly one piece. Repeated rows are packed like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_file)
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(PIECE_COLUMNS)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECE_COLUMNS)

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(text_bytes(batch["text"]))):
                rows += packer.add(doc_id, ids + END_ID)
                if packer.pooled >= POOL_TOKENS:
                    rows += packer.solve(last=False)
            yield as_batch(rows)
        yield as_batch(list(packer.solve(last=True)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
