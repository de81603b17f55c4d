import os
import random
from array import array
from itertools import chain

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sparkworks.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_are_the_models_own():
    library, encoder, rng = SentencePieceProcessor(model_file=MODEL), pieces.PieceEncoder(MODEL), random.Random(0)
    words = ["Hello", "the", "if (x==1){", "   ", "\n\n", "import numpy", "日本", "é", "internationalization", "aaaaaaa",
             "....", "!!??", "0123456", "\t", "µ", "ing", "thethe", " ", "\U0001f600"]
    for _ in range(800):
        text = "".join(rng.choices(words, k=12))
        ids = library.encode(text)
        assert array("I", encoder.encode(text)).tolist() == ids
        assert list(chain.from_iterable(encoder.search("▁" + text.replace(" ", "▁")))) == ids  # without the memory


def test_search_commits_as_it_goes():
    encoder = pieces.PieceEncoder(MODEL)
    runs = list(encoder.search("▁" + "thing" * 5000))
    assert len(runs) > 300 and max(map(len, runs)) < 100


def test_parts_of_stretches_are_searched_once(monkeypatch):
    encoder, searched, search = pieces.PieceEncoder(MODEL), [], pieces.PieceEncoder.search
    monkeypatch.setattr(pieces.PieceEncoder, "search", lambda self, text: searched.append(text) or search(self, text))
    for text in ("a thing\nother", "a thing\nthing", "b other\nother"):
        encoder.encode(text)
    assert sorted(searched) == sorted(["▁a", "▁thing", "\n", "other", "thing", "▁b", "▁other"])


def test_null_and_empty_ids_decode_to_nothing():
    encoder = pieces.PieceEncoder(MODEL)
    ids = pa.array([[1], None, [], array("I", encoder.encode("é x\n")).tolist()], pa.list_(pa.int32()))
    assert encoder.decode(ids[1:]) == ["", "", "é x\n"]
    assert encoder.decode(ids[:0]) == []


def test_odd_rows_round_trip(spark, odd):
    rows = [(1, None), (2, ""), (3, " "), (None, "a  b\n"), (5, "x" * 100_000), (5, "x▁y"), (6, "\x00é\r\n")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ids int")
    encoded = pieces.encode_texts(frame, MODEL)
    assert {(r.doc_id, r.n_ids == 0, r.restored) for r in encoded.collect()} == {
        (1, True, True), (2, True, True), (3, False, True), (None, False, True), (5, False, True), (5, False, False),
        (6, False, True)}
    assert pieces.encode_texts(frame.limit(0), MODEL).count() == 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    back = pieces.decode_ids(pieces.encode_texts(docs, MODEL), MODEL)
    assert back.exceptAll(docs.na.fill("")).count() == 0 == docs.na.fill("").exceptAll(back).count()
