"""Toxicity of whole texts, by a recurrent network over overlapping word windows.

The network learns on windows of a bounded sample of labelled documents. A
document's score rests on its most toxic window; how that, and the number of windows
tried, relate to the label is fitted on other labelled documents. A fifth of all
documents, by a checksum of their id, is held out of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sparkworks.llm.common import held, materialize, text_bytes
from sparkworks.llm.gru import BUCKETS, SIZE, TRIGRAMS, Network, features, sigmoid, words_of

WINDOW, STEP = 64, 48
#: Labelled documents that the network and the calibration see at most, and windows of each for training.
TRAINING, CALIBRATION, WINDOWS_EACH = 6000, 3000, 8
FIT_STEPS = 300
KNOWN_WORDS = 300_000
WINDOWS_AT_ONCE = 512


class Words(dict):
    """Numbers words from 1 and keeps their features until asked for."""

    def __init__(self):
        super().__init__()
        self.found = [[2 * BUCKETS] * (1 + TRIGRAMS)]

    def __missing__(self, word: bytes) -> int:
        self.found.append(features(word))
        self[word] = len(self) + 1
        return len(self)

    def windows(self, text: bytes) -> np.ndarray:
        """Overlapping windows that together hold every word of ``text``; none if it has no words."""
        ids = np.fromiter(map(self.__getitem__, words_of(text)), np.int32)
        if not len(ids):
            return np.zeros((0, WINDOW), np.int32)
        more = -(-max(0, len(ids) - WINDOW) // STEP)
        ids = np.pad(ids, (0, more * STEP + WINDOW - len(ids)))
        return np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STEP]


def fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def train(sample: DataFrame) -> Network | None:
    """Fit a network to windows of labelled documents (``doc_id``, ``text``, ``toxic``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held("toxicity")
        for batch in batches:
            rows = []
            for doc_id, toxic, text in zip(batch["doc_id"].to_pylist(), batch["toxic"].to_pylist(), text_bytes(batch["text"])):
                words = words_of(text)
                starts = np.arange(0, max(1, len(words) - WINDOW + STEP), STEP)
                if len(starts) > WINDOWS_EACH:
                    starts = np.random.default_rng(doc_id % 2**32).choice(starts, WINDOWS_EACH, replace=False)
                rows += [(doc_id, toxic, b" ".join(words[a:a + WINDOW])) for a in starts if words]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int32(), pa.binary()))], ["doc_id", "toxic", "words"])

    parts = sample.select("doc_id", "toxic", "text").mapInArrow(cut, "doc_id long, toxic int, words binary")
    rows = sorted(map(tuple, parts.collect()))  # TRAINING * WINDOWS_EACH windows at most
    labels = np.array([r[1] for r in rows], np.float32)
    if len(set(labels.tolist())) < 2:
        return None
    words = Words()
    windows = np.concatenate([words.windows(bytes(r[2])) for r in rows])
    found, documents = np.array(words.found), np.array([r[0] for r in rows])
    first = Network()
    first.start_from_odds(found, windows, labels, documents)
    first.fit(found, windows, labels, FIT_STEPS // 3)
    # Most windows of a toxic document are harmless: learn again from its most toxic third alone.
    logits = np.concatenate([first.forward(first.inputs(first.vectors(found)), windows[k:k + WINDOWS_AT_ONCE])
                             for k in range(0, len(windows), WINDOWS_AT_ONCE)])
    order = np.lexsort((-logits, documents))
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order)) - np.searchsorted(documents, documents[order])
    size = np.searchsorted(documents, documents, "right") - np.searchsorted(documents, documents)
    kept = (labels == 0) | (3 * rank < size)
    network = Network()
    network.start_from_odds(found, windows[kept], labels[kept], documents[kept])
    network.fit(found, windows[kept], labels[kept], FIT_STEPS)
    return network


class Reader:
    """Runs the network over whole texts, remembering what each word feeds it.

    What an earlier step keeps in this process is freed first.
    """

    def __init__(self, network: Network):
        held("toxicity")
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.words, self.filled = Words(), 0
        self.inputs = np.zeros((2, KNOWN_WORDS, 3 * SIZE), np.float32)

    def highest(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Highest logit of any window of each text (NaN without words), and its number of windows."""
        parts = [self.read(part) for part in in_parts(texts)]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0), np.zeros(0, np.int64))

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) > KNOWN_WORDS // 2:
            self.forget()
        windows = [self.words.windows(t) for t in texts]
        new = np.array(self.words.found, np.int64).reshape(-1, 1 + TRIGRAMS)
        self.words.found, end = [], self.filled + len(new)
        if end > self.inputs.shape[1]:  # one text alone may bring more words
            self.inputs = np.concatenate([self.inputs, np.zeros((2, end, 3 * SIZE), np.float32)], 1)
        self.inputs[:, self.filled:end] = self.network.inputs(self.network.vectors(new))
        self.filled = end
        sizes, every = np.array([len(w) for w in windows]), np.concatenate(windows)
        top = np.full(len(texts), np.nan)
        if len(every):
            logits = np.concatenate([self.network.forward(self.inputs, every[k:k + WINDOWS_AT_ONCE])
                                     for k in range(0, len(every), WINDOWS_AT_ONCE)])
            top[sizes > 0] = np.maximum.reduceat(logits, (np.cumsum(sizes) - sizes)[sizes > 0])
        return top, sizes


def in_parts(texts: list[bytes], size: int = 1 << 18) -> Iterator[list[bytes]]:
    """Runs of texts of about ``size`` bytes, so that a batch of long ones is not held as windows at once."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def calibrate(rows: list[tuple[float, int, int]], rate: float) -> np.ndarray:
    """Logistic weights of 1, the logit and the log of the window count, from (logit, windows, label).

    Few rows leave them near what training on equal shares of both labels implies,
    given the true ``rate`` of label 1.
    """
    x = np.array([(1, a, np.log(n)) for a, n, _ in rows]).reshape(-1, 3)
    y, start = np.array([r[2] for r in rows]), np.array([np.log(rate / (1 - rate)), 1, 0])
    weights = start

    def loss(w: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, x @ w) - y * (x @ w)) + ((w - start) ** 2).sum() / 2

    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - (weights - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


class Model:
    """A fitted network with its calibration; without one, every text scores ``rate``."""

    def __init__(self, rate: float, network: Network | None):
        self.rate, self.network, self.weights = rate, network, None

    def reader(self) -> Reader | None:
        return self.network and Reader(self.network)

    def scores(self, reader: Reader | None, texts: list[bytes]) -> np.ndarray:
        if reader is None:
            return np.full(len(texts), self.rate)
        top, sizes = reader.highest(texts)
        total = self.weights[0] + self.weights[1] * top + self.weights[2] * np.log(np.maximum(sizes, 1))
        return np.where(np.isnan(top), self.rate, sigmoid(total))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled documents that are not held out."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("fold", fold()).where("fold > 0"))
    order = F.xxhash64("doc_id")
    chosen = (known.where("fold > 1").orderBy(order).limit(TRAINING)
              .union(known.where("fold = 1").orderBy(order).limit(CALIBRATION)))
    sample = materialize(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    rate = float(sample.agg((F.coalesce(F.sum("toxic"), F.lit(0)) + 1) / (F.count("*") + 2)).first()[0])
    model = Model(min(rate, 0.49), train(sample.where("fold > 1")))
    network = model.network

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network)
        for batch in batches:
            top, sizes = reader.highest(text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(sizes, pa.int64()), batch["toxic"]],
                                             ["logit", "windows", "toxic"])

    if network:
        checked = (sample.where("fold = 1").select("text", "toxic")
                   .mapInArrow(check, "logit double, windows long, toxic int").where("not isnan(logit)"))
        model.weights = calibrate([tuple(r) for r in checked.collect()], rate)  # CALIBRATION rows at most
    return model


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs`` (``doc_id``, ``text``), learnt from ``labels`` (``doc_id``, ``toxic``).

    Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from
    0.5 on). Texts without words, null ones included, score the share of toxic
    labels, and so does everything if the labels do not hold both kinds. A repeated
    label counts once, as toxic if any says so. Rows without a doc_id are scored, never learnt from.
    """
    model = fit(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            scores = model.scores(reader, text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()),
                                              pa.array(scores >= 0.5).cast(pa.int32())],
                                             ["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not predicted toxic; columns unchanged."""
    model = fit(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            yield batch.filter(pa.array(model.scores(reader, text_bytes(batch["text"])) < 0.5))

    return docs.mapInArrow(run, docs.schema)
