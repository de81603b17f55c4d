import random

import numpy as np
import pyarrow as pa
import xxhash

from sparkworks.llm.words import codes_of_texts, in_parts, word_codes


def test_words_are_those_of_split():
    texts = ["", None, " ", "a", "A añ　b\x1c😀c\x85\n  Ünï", "x\n\ny z\r\n", "w" * 7 + " " + "w" * 8 + " " + "w" * 9,
             *(" ".join("v" * n + end for end in "ab") for n in (15, 16, 17, 63, 64, 65, 1000))]
    for text, codes in zip(texts, codes_of_texts(texts), strict=True):
        words = (text or "").lower().split()
        assert len(words) == len(codes) and (codes == word_codes(text)[0] | np.uint64(1)).all()
        assert np.diff(word_codes(text)[1], prepend=0).tolist() == [len(line.split()) for line in (text or "").split("\n")]
        assert codes.tolist() == [xxhash.xxh3_64_intdigest(w) | 1 for w in words]


def test_codes_of_all_lengths():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcxyz019-é") for _ in range(n)) for n in range(1, 40) for _ in range(50)]
    assert word_codes(" ".join(words))[0].tolist() == [xxhash.xxh3_64_intdigest(w) for w in words]


def test_parts_hold_every_row():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(["a" * 7, None, "", "b" * 30, "c", "d"])})
    parts = list(in_parts(batch, 10))
    assert len(parts) > 1 and pa.Table.from_batches(parts)["text"].to_pylist() == batch["text"].to_pylist()
    assert not list(in_parts(batch.slice(0, 0)))
