import os
import random
import zlib
from array import array
from collections import defaultdict
from itertools import product

from tokenizers import Tokenizer

from sparkworks.llm import packing
from sparkworks.llm.tokens import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_is_the_closest_multiset():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        room = rng.randint(0, 60)
        totals = [sum(n * k for n, k in zip(counts, ks)) for ks in product(*[range(c + 1) for c in counts.values()])]
        chosen = packing.fullest(counts, room)
        assert all(0 < k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(t for t in totals if t <= room)


def test_words_encode_as_whole_texts_do():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["Don't stop, x's! 12.5%", "Á é́ ß ΑΣ.", "a b c\x85d", "", "x.,y ...", "a <|endoftext|> b", "A<|endoftext|>B", "a <|ENDOFTEXT|> b",
             "x" * 200 + ". y", "日本 語 \U0001f600"]
    for text, ids in zip(texts, WordEncoder(TOKENIZER).encode(t.encode() for t in texts)):
        assert list(array("I", ids)) == tokenizer.encode(text, add_special_tokens=False).ids


def check_pieces(docs, pieces, size):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        by_doc[p.doc_id].append(p)
    for pieces_in in sequences.values():
        at = 0
        for p in sorted(pieces_in, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= size
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(array("I", ids[at:at + p.length]).tobytes())
            at += p.length
        assert at == len(ids)
    return sequences


def test_pieces_restore_odd_documents(spark):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["sun", "moon,", "Stars"], k=rng.choice([1, 5, 40, 41, 300])))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " \n"), (103, "word " * 5000)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, start int").coalesce(1)
    pieces = packing.pack(frame, TOKENIZER, size=64).collect()
    sequences = check_pieces(docs, pieces, 64)
    assert len(sequences) == -(-sum(p.length for p in pieces) // 64)  # only the last sequence is padded
    assert packing.pack(frame.limit(0), TOKENIZER).count() == 0


def test_one_common_length_is_cut_to_fit(spark):
    frame = spark.range(500).selectExpr("id doc_id", "repeat('sun ', 44) text").coalesce(1)
    pieces = packing.pack(frame, TOKENIZER, size=64).collect()
    assert len(check_pieces([(i, "sun " * 44) for i in range(500)], pieces, 64)) == -(-500 * 45 // 64)


def test_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    check_pieces(docs.select("doc_id", "text").collect(), packing.pack(docs, TOKENIZER).collect(), 2048)
