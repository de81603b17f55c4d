import hashlib
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sparkworks.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc])


def climb(nodes):
    """The top of a tree, and the siblings on each node's way up."""
    ways = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(under):
            run = k // 16 * 16
            for i in below:
                ways[i].append((nodes[run:k], nodes[k + 1:run + 16]))
        nodes = [h(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        under = [sum(under[k:k + 16], []) for k in range(0, len(under), 16)]
    return nodes[0], ways


def plain(docs):
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((d for d in docs if d[1] == s), key=lambda d: (d[0], leaf(d))) for s in sources}
    trees = {s: climb([leaf(d) for d in members[s]]) for s in sources}
    root, above = climb([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, above):
        for d, way in zip(members[s], trees[s][1]):
            way, node = way + top, leaf(d)
            if crc32(str(d[0]).encode()) % 5 == 0 and d[4] is not None:
                node = leaf((*d[:4], "".join(c.lower() if c < "\x80" else c for c in d[4])))
            for left, right in way:
                node = h(*left, node, *right)
            out.append((d[0], leaf(d), trees[s][0], root, h(*[x for a, b in way for x in a + b]), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("n,sources", [(1, 1), (16, 1), (17, 1), (700, 3), (300, 40)])
def test_manifest_matches_plain_form(spark, n, sources):
    # Made-up documents: one source has most, fields may be null, ids and rows repeat.
    rng = random.Random(n)
    names = [None, "", "É", "é"] + [f"s{i}" for i in range(sources)]
    docs = [(i, names[-1] if sources == 1 or i % 2 else rng.choice(names), rng.choice(["de", None]), rng.choice([None, 7]),
             rng.choice([None, "", "lower", "UPPER É", "Mixed\n"])) for i in range(n)]
    if n > 100:
        docs += docs[:3] + [(5, *docs[5][1:4], "other")]
    frame = spark.createDataFrame([(*d, "x") for d in docs],
                                  "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    # Made-up damage: a fifth of the copies lose their upper case.
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    copies = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text"))
    assert sorted(map(tuple, manifest.check_copies(frame, copies).collect())) == plain(docs)


def test_nothing_to_check(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.check_copies(docs, F.col("text")).count() == 0


def test_resumed_parent_equals_a_new_one():
    children = [h(str(i)) for i in range(16)]
    kept = manifest.states(children)
    for i in range(16):
        other = [*children[:i], "x", *children[i + 1:]]
        assert manifest.resume(kept[i], "x", "".join(children[i + 1:])) == h(*other)
