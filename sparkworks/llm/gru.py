"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as an embedding of itself and the mean embedding of its character
trigrams, both by hashed buckets. Two recurrent passes read a window in both
directions, attention weighs the states, and one logit comes out.
"""

from __future__ import annotations

import zlib

import numpy as np

BUCKETS = 1 << 14
TRIGRAMS = 12
SIZE = 8  # of each embedding and of each direction's state
PUNCTUATION = bytes.maketrans(b".,;:!?\"'()[]{}<>*#$%&|/\\_-", b" " * 26)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(PUNCTUATION).split()


def features(word: bytes) -> list[int]:
    """Bucket of the word, then of its trigrams; 2 * BUCKETS fills up. Long words keep both ends."""
    marked = b"<" + word + b">"
    parts = [marked[k:k + 3] for k in range(len(marked) - 2)]
    if len(parts) > TRIGRAMS:
        parts = parts[:TRIGRAMS - 4] + parts[-4:]
    found = [zlib.crc32(word) % BUCKETS, *[BUCKETS + zlib.crc32(p) % BUCKETS for p in parts]]
    return found + [2 * BUCKETS] * (1 + TRIGRAMS - len(found))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def summed(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the value rows of each place."""
    places, values = places.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(places, kind="stable")
    starts = np.flatnonzero(np.diff(places[order], prepend=-1))
    out = np.zeros((size, values.shape[1]), values.dtype)
    out[places[order[starts]]] = np.add.reduceat(values[order], starts)
    return out


class Network:
    """``windows`` are rows of word numbers into a table of inputs; number 0 is padding."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
        self.weights = {
            "embedding": rng.normal(0, 0.1, (2 * BUCKETS + 1, SIZE)).astype(np.float32),
            "input": normal(2, 2 * SIZE, 3 * SIZE), "bias": np.zeros((2, 1, 3 * SIZE), np.float32),
            "state": normal(2, SIZE, 3 * SIZE), "attention": np.zeros((2 * SIZE, 1), np.float32),
            "out": normal(2 * SIZE, 1), "offset": np.zeros(1, np.float32)}

    def vectors(self, found: np.ndarray) -> np.ndarray:
        """Input vector of each word, from its features."""
        e = self.weights["embedding"]
        used = (found[:, 1:, None] < 2 * BUCKETS)
        chars = (e[found[:, 1:]] * used).sum(1) / np.maximum(used.sum(1), 1).astype(np.float32)
        return np.concatenate([e[found[:, 0]], chars], 1)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions."""
        return vectors @ self.weights["input"] + self.weights["bias"]

    def forward(self, inputs: np.ndarray, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window. ``keep`` collects what ``gradients`` needs."""
        w, (n, steps), s = self.weights, windows.shape, SIZE
        both = np.stack([windows, windows[:, ::-1]])
        real = (both > 0).astype(np.float32)[..., None]
        h, states = np.zeros((2, n, s), np.float32), np.empty((steps, 2, n, s), np.float32)
        for t in range(steps):
            x = np.stack([inputs[0][both[0, :, t]], inputs[1][both[1, :, t]]])
            u = h @ w["state"]
            gates = sigmoid(x[..., :2 * s] + u[..., :2 * s])
            new = np.tanh(x[..., 2 * s:] + gates[..., :s] * u[..., 2 * s:])
            step = gates[..., s:] * real[:, :, t]
            if keep is not None:
                keep.append((h, u[..., 2 * s:], gates, new, step))
            h = h + step * (new - h)
            states[t] = h
        joined = np.concatenate([states[:, 0], states[::-1, 1]], 2)
        score = (joined @ w["attention"])[..., 0] - 1e9 * (1 - real[0, :, :, 0].T)
        score = np.exp(score - score.max(0))
        share = score / score.sum(0)
        pooled = (share[..., None] * joined).sum(0)
        if keep is not None:
            keep.append((both, real, joined, share, pooled))
        return (pooled @ w["out"])[:, 0] + w["offset"]

    def gradients(self, found: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; ``found`` are the features of the words."""
        w, s, keep = self.weights, SIZE, []
        vectors = self.vectors(found)
        inputs = self.inputs(vectors)
        logits = self.forward(inputs, windows, keep)
        both, real, joined, share, pooled = keep.pop()
        g = {k: np.zeros_like(v) for k, v in w.items()}
        d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)[:, None]
        g["out"], g["offset"] = pooled.T @ d_logit, d_logit.sum(0)
        d_pooled = d_logit @ w["out"].T
        d_share = (joined * d_pooled).sum(2)
        d_score = share * (d_share - (share * d_share).sum(0))
        g["attention"] = np.einsum("tns,tn->s", joined, d_score)[:, None]
        d_joined = share[..., None] * d_pooled + d_score[..., None] * w["attention"][:, 0]
        d_states = np.stack([d_joined[..., :s], d_joined[::-1, :, s:]], 1)
        d_inputs, d_all = np.zeros_like(inputs), np.empty((windows.shape[1], 2, len(windows), 3 * s), np.float32)
        dh = np.zeros((2, windows.shape[0], s), np.float32)
        for t in range(windows.shape[1] - 1, -1, -1):
            h, u, gates, new, step = keep[t]
            dh = dh + d_states[t]
            d_new = dh * step * (1 - new ** 2)
            d_step = dh * (new - h) * real[:, :, t]
            reset, update = gates[..., :s], gates[..., s:]
            d_x = np.concatenate([d_new * u * reset * (1 - reset), d_step * update * (1 - update), d_new], 2)
            d_u = np.concatenate([d_x[..., :2 * s], d_new * reset], 2)
            g["state"] += h.transpose(0, 2, 1) @ d_u
            dh = dh * (1 - step) + d_u @ w["state"].transpose(0, 2, 1)
            d_all[t] = d_x
        for k in (0, 1):
            d_inputs[k] = summed(both[k].T, d_all[:, k], len(found))
        g["bias"] = d_inputs.sum(1, keepdims=True)
        g["input"] = vectors.T @ d_inputs
        d_vectors = (d_inputs @ w["input"].transpose(0, 2, 1)).sum(0)
        count = np.maximum((found[:, 1:] < 2 * BUCKETS).sum(1), 1)[:, None].astype(np.float32)
        d_chars = np.repeat((d_vectors[:, s:] / count)[:, None], TRIGRAMS, 1)
        g["embedding"] = summed(found, np.concatenate([d_vectors[:, None, :s], d_chars], 1), len(w["embedding"]))
        g["embedding"][-1] = 0
        return g

    def start_from_odds(self, found: np.ndarray, windows: np.ndarray, labels: np.ndarray, documents: np.ndarray) -> None:
        """Set the first embedding component to how much a bucket speaks for label 1.

        It is the log odds of the bucket's document counts, shrunk where they are few.
        """
        seen = [np.zeros(2 * BUCKETS + 1), np.zeros(2 * BUCKETS + 1)]
        cuts = np.flatnonzero(np.diff(documents)) + 1
        for part, first in zip(np.split(windows, cuts), [0, *cuts]):
            seen[int(labels[first])][np.unique(found[np.unique(part)])] += 1
        label_1 = labels[np.concatenate([[0], cuts])].sum()
        odds = np.log((seen[1] + 0.5) / (label_1 + 1)) - np.log((seen[0] + 0.5) / (len(cuts) + 2 - label_1))
        total = seen[0] + seen[1]
        self.weights["embedding"][:, 0] = odds * total / (total + 10)

    def fit(self, found: np.ndarray, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int = 128) -> None:
        """Adam over batches with as many windows of either label."""
        rng = np.random.default_rng(1)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        sides = [np.flatnonzero(labels == k) for k in (0, 1)]
        for t in range(1, steps + 1):
            rows = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            used, own = np.unique(windows[rows], return_inverse=True)
            if used[0]:  # number 0 stays the padding
                used, own = np.concatenate([[0], used]), own + 1
            g = self.gradients(found[used], own.reshape(len(rows), -1), labels[rows])
            rate = 0.01 * min(1, 2 * (1 - t / (steps + 1)))
            for k, v in g.items():
                first[k] += 0.1 * (v - first[k])
                second[k] += 0.01 * (v ** 2 - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.99 ** t)) + 1e-6)
