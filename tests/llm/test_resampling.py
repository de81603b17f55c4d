import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sparkworks.llm import resampling


def plain_features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target):
    s, t = (Counter(b for _, text in rows for b in plain_features(text)) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = []
    for i, text in docs:
        found = plain_features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:25 * len(able) // 100], 1):
        r[4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("at_once", [1, 40, 1 << 20])
def test_features_of_texts_cut_anywhere(monkeypatch, at_once):
    monkeypatch.setattr(resampling, "AT_ONCE", at_once)
    rng = random.Random(at_once)
    texts = ["", "one", "  ", "A b. C", "\0x\0", "É é", "a" * 100, " " * 90 + "x", "x" + "." * 90 + "y z"]
    texts += ["".join(rng.choice("ab É.\0 ") for _ in range(rng.randrange(200))) for _ in range(60)]
    got = [[] for _ in texts]
    for index, bucket in resampling.features([t.encode() for t in texts], 10000):
        for i, b in zip(index, bucket):
            got[i].append(b)
    assert [sorted(g) for g in got] == [sorted(plain_features(t)) for t in texts]


def test_draw_matches_plain_form(spark):
    # Made-up texts: copies, nulls, empty and very long ones, and columns named like the results.
    rng = random.Random(8)
    words = ["red", "Blue", "grün", "x1", "the", "-", "\n"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(80)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "the " * 30_000), docs[5], docs[5]]
    target = [(0, "red red grün"), (1, None), (2, "x1 the x1 " * 9)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, score int").repartition(5)
    other = spark.createDataFrame(target, "item_id long, text string")
    assert sorted(map(tuple, resampling.resample(frame, other).collect()), key=str) == plain(docs, target)
    assert resampling.resample(frame.limit(0), other.limit(0)).count() == 0
