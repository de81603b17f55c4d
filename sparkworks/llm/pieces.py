"""Encoding text into SentencePiece ids, and back, by a streaming Viterbi search.

The vocabulary's model joins characters into pieces, the best-ranked pair first.
Which pieces may then stand side by side depends on the two alone, and to every
position of a text leads exactly one sequence of pieces whose neighbours all fit. The
search finds it from the last ``longest`` positions only, the length of the longest
piece. Whenever the ways to all these positions pass through one boundary, nothing
later can change what lies before it: those ids are committed and forgotten. So
memory does not grow with the text.

Such a boundary always lies between two characters that no piece holds side by side,
as before a space that follows another character. Stretches between spaces, and their
parts between other such boundaries, are therefore searched once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
REMEMBERED = 700_000


class PieceEncoder(dict):
    """Remembers the ids of stretches, as little-endian 32-bit values."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.piece = [model.id_to_piece(i) for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        usual = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {self.piece[i]: i for i in sorted(usual, key=lambda i: (len(self.piece[i]) > 1, -model.get_score(i)))}
        self.longest = max(map(len, pieces))
        self.joined = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        # Only runs of spaces may hold a space after their first character.
        self.splits = all(SPACE not in p[1:] or not p.strip(SPACE) for p in pieces)
        self.id = list(pieces.values())
        self.rank: dict[str, int] = {}  # characters first, then pieces as the model joins them
        self.halves: list[tuple[int, int] | None] = []
        self.joins: dict[tuple[int, int], int] = {}
        self.fit: dict[tuple[int, int], bool] = {}
        for rank, piece in enumerate(pieces):
            pairs = ((self.rank.get(piece[:k]), self.rank.get(piece[k:])) for k in range(1, len(piece)))
            halves = next((p for p in pairs if None not in p and self.fits(*p)), None)
            self.halves.append(halves)
            if halves:
                self.joins[halves] = rank
            if halves or len(piece) == 1:
                self.rank[piece] = rank
        self.fit.clear()
        self.ending: dict[str, set[int]] = {}  # lengths of the pieces with these last three characters
        for piece in self.rank:
            self.ending.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths: dict[str, list[int]] = {}
        texts = [p.replace(SPACE, " ").encode() for p in self.piece]
        for value, i in enumerate(self.byte_ids):
            texts[i] = bytes([value])
        for i in set(every).difference(usual, self.byte_ids):
            texts[i] = b""
        self.texts = pa.array(texts, pa.binary())

    @staticmethod
    @lru_cache(1)
    def of(path: str) -> "PieceEncoder":
        """The encoder of this process, kept between tasks."""
        return PieceEncoder(path)

    def fits(self, left: int, right: int) -> bool:
        """Whether the model leaves two pieces side by side.

        Undoes their joins from the latest on; they do not fit if parts that met at
        the border would have been joined before that.
        """
        limit = len(self.id)
        while True:
            if self.joins.get((left, right), limit) < limit:
                return False
            inner_left, inner_right = self.halves[left], self.halves[right]
            if inner_left and (left > right or not inner_right):
                limit, left = left, inner_left[1]
            elif inner_right:
                limit, right = right + 1, inner_right[0]  # of equal joins, the left one comes first
            else:
                return True

    def lengths_of(self, tail: str) -> list[int]:
        """Lengths that a piece can have where the last three characters are ``tail``, longest first."""
        found = set().union(*(self.ending.get(tail[k:], ()) for k in range(len(tail))))
        self.lengths[tail] = sorted(found, reverse=True)
        return self.lengths[tail]

    def search(self, text: str) -> Iterator[list[int]]:
        """Commit runs of ids as soon as they are certain."""
        rank, fit, longest, lengths = self.rank.get, self.fit, self.longest, self.lengths.get
        last, back, done = [-1], [0], 0  # piece before each position since the last commit, and its start
        for end in range(1, len(text) + 1):
            piece, begin = -1, end - 1  # a character without a piece stands alone
            tail = text[max(end - 3, 0):end]
            for length in lengths(tail) or self.lengths_of(tail):
                start = end - length
                if start >= done and (found := rank(text[start:end])) is not None:
                    before = last[start - done]
                    if before >= 0:
                        fitting = fit.get((before, found))
                        if fitting is None:
                            fitting = fit[before, found] = self.fits(before, found)
                        if not fitting:
                            continue
                    piece, begin = found, start
                    break
            last.append(piece)
            back.append(begin)
            if end - done >= 4 * longest:
                ends = set(range(end - longest + 1, end + 1))
                while len(ends) > 1:  # follow the ways back until they meet
                    latest = max(ends)
                    ends.remove(latest)
                    ends.add(back[latest - done])
                common = ends.pop()
                if common > done:
                    yield self.way_back(text, last, back, done, common)
                    last, back, done = last[common - done:], back[common - done:], common
        yield self.way_back(text, last, back, done, len(text))

    def way_back(self, text: str, last: list[int], back: list[int], start: int, end: int) -> list[int]:
        found: list[int] = []
        while end > start:
            piece, begin = last[end - start], back[end - start]
            found += [self.id[piece]] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[begin:end].encode())]
            end = begin
        return found[::-1]

    def __missing__(self, stretch: str) -> bytes:
        cuts = [k for k in range(1, len(stretch)) if stretch[k - 1:k + 1] not in self.joined]
        if cuts:
            self[stretch] = b"".join([self[stretch[a:b]] for a, b in zip([0, *cuts], [*cuts, len(stretch)])])
        else:
            self[stretch] = array("I", chain.from_iterable(self.search(stretch))).tobytes()
        return self[stretch]

    def encode(self, text: str) -> bytes:
        """Ids of a text, spaces kept as they are and one put before it."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
            self.fit.clear()
            self.lengths.clear()
        text = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, STRETCHES(text))) if self.splits else self[text]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that ``encode`` was given; null ids give an empty one."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        pieces = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), self.texts.take(ids.flatten()))
        return [t.decode(errors="replace")[1:] for t in pc.binary_join(pieces, b"").to_pylist()]


#: A run of spaces with what follows up to the next space.
STRETCHES = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every row's whole text, and whether they decode to it.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``ids``, ``n_ids`` and
    ``restored``. Characters without a piece become their UTF-8 bytes. Null and
    empty texts have no ids. A text that holds the space mark U+2581 itself decodes
    to a space there, and ``restored`` is false.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [np.frombuffer(encoder.encode(t), "<i4") for t in texts]
                sizes = np.array([len(x) for x in ids])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids))
                restored = [back == t for back, t in zip(encoder.decode(lists), texts)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists, pa.array(sizes, pa.int64()), pa.array(restored)], ["doc_id", "ids", "n_ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model_file)
        for batch in batches:
            texts = pa.array(encoder.decode(batch["ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], texts], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")
