import itertools
import random

import pytest
import xxhash

from sparkworks.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_plain_form(spark):
    texts = ["", "  ", "One", "One two", "ÀB c d e f", "a b\tc\x0bd e f g\nh", "x " * 500 + "y z"]
    for t in texts:
        assert simhash.fingerprint(t.encode()) == plain_fingerprint(t)
    native = spark.sql("select xxhash64('a b c') h").first().h
    assert native % 2**64 == xxhash.xxh64_intdigest("a b c", 42)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for start in list(codes)[:40]:  # chains of small steps
        for _ in range(6):
            for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                start ^= 1 << b
            codes.add(start)
    crowd = rng.getrandbits(64)  # many codes around one anchor
    codes |= {crowd ^ 1 << a ^ 1 << b for a in range(50, 64) for b in range(50, 64)}
    signed = [c - 2**64 if c >= 2**63 else c for c in codes]
    found = simhash.links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    assert all(((u ^ v) % 2**64).bit_count() <= 2 for u, v in found)
    want = plain_groups(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    linked = set(map(tuple, found))
    assert plain_groups(signed, lambda a, b: (a, b) in linked or (b, a) in linked) == want


def test_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(30)] + [(7, 7)]
    rng.shuffle(edges)
    got = dict(components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_groups_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, None, "c"), (8, "", None), (None, text, "d"),
            (None, "quite another text of a few words", "e"), (7, "One", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, 3), (None, None), (7, 7)], key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.component or "" for r in kept.collect())) == ["", "b", "e", "f"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_all_pairs(spark, folder, request):
    from tests.conftest import sf_dir
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    codes = [(r.doc_id, plain_fingerprint(r.text or "")) for r in rows]
    groups = plain_groups(sorted({c for _, c in codes}), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, c in codes:
        first[groups[c]] = min(i, first.get(groups[c], i))
    want = sorted((i, f"{c:016x}", first[groups[c]]) for i, c in codes)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want
