"""64-bit codes of all words of a text at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
#: White space beyond ASCII, as ``str.split`` has it.
WIDE_SPACES = [chr(i) for i in range(0x80, 0x3001) if chr(i).isspace()]
SPACE = np.array([i < 0x80 and chr(i).isspace() for i in range(256)])
#: Parts of the secret that XXH3 mixes into inputs of up to 3, 8 and 16 bytes.
FLIPS = [np.uint64(x) for x in (0x87275A9B, 0xC73AB174C5ECD5A2, 0x6782737BEA4239B9, 0xAF56BC3B0996523A)]


def mixed(codes: np.ndarray, *steps: int) -> np.ndarray:
    """Shift and multiply in turn."""
    for shift, factor in zip(steps[::2], [*steps[1::2], 1]):
        codes = (codes ^ codes >> np.uint64(shift)) * np.uint64(factor)
    return codes


def folded_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Upper and lower half of the 128-bit products, put together by exclusive or."""
    low, half = np.uint64(2**32 - 1), np.uint64(32)
    cross = (a >> half) * (b & low) + ((a & low) * (b & low) >> half)
    other = (a & low) * (b >> half) + (cross & low)
    return (a >> half) * (b >> half) + (cross >> half) + (other >> half) ^ a * b


def hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH3 (64 bits) of each given part of ``data``; parts are not empty."""
    padded, sizes = data + bytes(8), ends - starts
    fours, eights = (np.ndarray(len(data) + 1, kind, padded, strides=(1,)) for kind in ("<u4", "<u8"))  # from each place on
    codes = np.empty(len(starts), np.uint64)
    short, medium, long, longest = (np.flatnonzero((sizes > a) & (sizes <= b)) for a, b in ((0, 3), (3, 8), (8, 16), (16, len(data))))
    at, n = starts[short], sizes[short]
    first, middle, last = (fours[at + k].astype(np.uint64) & np.uint64(255) for k in (0, n >> 1, n - 1))
    joined = first << np.uint64(16) | middle << np.uint64(24) | last | n.astype(np.uint64) << np.uint64(8)
    codes[short] = mixed(joined ^ FLIPS[0], 33, 0xC2B2AE3D27D4EB4F, 29, 0x165667B19E3779F9, 32)
    at, n = starts[medium], sizes[medium]
    x = (fours[at + n - 4] + (fours[at].astype(np.uint64) << np.uint64(32))) ^ FLIPS[1]
    turned = [x << np.uint64(k) | x >> np.uint64(64 - k) for k in (49, 24)]
    x = (x ^ turned[0] ^ turned[1]) * np.uint64(0x9FB21C651E98DF25)
    codes[medium] = mixed((x ^ (x >> np.uint64(35)) + n.astype(np.uint64)) * np.uint64(0x9FB21C651E98DF25), 28)
    at, n = starts[long], sizes[long]
    a, b = eights[at] ^ FLIPS[2], eights[at + n - 8] ^ FLIPS[3]
    codes[long] = mixed(n.astype(np.uint64) + a.byteswap() + b + folded_product(a, b), 37, 0x165667919E3779F9, 32)
    for i in longest.tolist():
        codes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return codes


def word_codes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """XXH3 of each lower-case word of ``text``, and how many words precede the end of each line.

    Words are those of ``str.split``, lines those of ``str.split("\\n")``.
    """
    text = (text or "").lower()
    if not text.isascii():
        for space in WIDE_SPACES:
            text = text.replace(space, " ")
    data = text.encode()
    points = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~SPACE[points], [False]))
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    return hashes(data, starts, ends), np.searchsorted(starts, np.append(np.flatnonzero(points == 10), len(data)))


def codes_of_texts(texts: list[str | None]) -> list[np.ndarray]:
    """The word codes of each text, made odd so that none is 0."""
    texts = [t or "" for t in texts]
    codes, ends = word_codes("\n".join(texts))
    last = np.cumsum([t.count("\n") + 1 for t in texts]) - 1
    return np.split(codes | np.uint64(1), ends[last[:-1]])


def in_parts(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes in their column ``text``."""
    held = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *np.flatnonzero(np.diff(held // size)) + 1, batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield batch.slice(a, b - a)
