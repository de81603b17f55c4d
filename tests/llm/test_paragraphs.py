import random

import numpy as np
import pytest

from sparkworks.llm import paragraphs as ps


def shingles(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def plain(rows, min_words=5):
    """Cluster all paragraphs by comparing every pair; the rest of each cluster is repeated."""
    found = [(i is None, i if i is not None else 0, n, line) for i, text in rows
             for n, line in enumerate((text or "").split("\n")) if len(line.split()) >= min_words]
    sets, group = [shingles(p[3]) for p in found], list(range(len(found)))
    where = {}
    for a, s in enumerate(sets):
        for b in {b for x in s for b in where.get(x, ())}:
            if len(s & sets[b]) >= 0.8 * len(s | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
        for x in s:
            where.setdefault(x, []).append(a)
    first = {}
    for p, g in zip(found, group):
        first[g] = min(p[:3], first.get(g, p[:3]))
    return sorted({(p[1], p[2], first[g][1]) for p, g in zip(found, group) if p[:3] != first[g]})


def test_odd_documents(spark, monkeypatch):
    monkeypatch.setattr(ps, "BLOCK", 50)
    rng = random.Random(6)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    base, long = line(80), line(30_000)
    rows = [(i, f"{line(30)}\n{base}\n{line(5)}") for i in range(1, 20)]
    for i in range(20, 320):  # many different near copies of one paragraph
        words = base.split()
        words[rng.randrange(80)] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(400, long), (401, long + "\n\n"), (402, None), (403, ""), (404, "a\n" * 50), (405, "Short line\nShort line")]
    docs = spark.createDataFrame([(i, t, "k", len(t or "")) for i, t in rows], "doc_id long, text string, number string, n_chars int")
    got = ps.repeated_paragraphs(docs).collect()
    assert sorted((r.doc_id, r.number, r.kept_doc_id) for r in got) == plain(rows)
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.start + r.length] == texts[r.doc_id].split("\n")[r.number] for r in got)
    left = ps.without_repeats(docs)
    assert left.schema == docs.schema or left.dtypes == docs.dtypes
    left = {r.doc_id: r for r in left.collect()}
    assert len(left) == len(rows) and left[1].text == texts[1] and left[402].text is None
    assert base not in left[2].text and left[2].text.count("\n") == 1 and left[2].n_chars == len(left[2].text)
    assert left[401].text == "\n" and left[404].text == texts[404]
    assert ps.repeated_paragraphs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_all_pairs(spark, folder):
    from tests.conftest import sf_dir
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").distinct().collect()]
    got = {(r.doc_id, r.number, r.kept_doc_id) for r in ps.repeated_paragraphs(docs).collect()}
    want = set(plain(rows))
    assert len(got ^ want) <= 0.01 * len(want), (len(got), len(want), list(got ^ want)[:5])


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ps, "BLOCK", 8)
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    opening, rows = words(30), []
    for i in range(60):  # one opening, sixty different endings, each in two versions
        ending = words(30)
        rows += [(i, " ".join(opening + ending)), (100 + i, " ".join(opening + ending[:-1] + ["x"]))]
    got = ps.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.number, r.kept_doc_id) for r in got) == plain(rows) == [(100 + i, 0, i) for i in range(60)]


def test_sets_of_many_places_are_linked_at_once():
    rng = np.random.default_rng(4)
    sets, place, component = [], [], []
    for p in range(200):
        bases = [np.arange(k, k + 40) * 7 for k in rng.integers(0, 10**6, 3)]
        for _ in range(rng.integers(1, 12)):
            base = bases[rng.integers(3)].copy()
            base[rng.integers(0, 40, rng.integers(0, 8))] += 2**31
            sets.append(np.unique(base).astype(np.uint32))
            place.append(p)
            component.append(rng.integers(0, 8))

    def groups(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return [group.index(g) for g in group]

    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if place[a] == place[b]]
    known = [(a, b) for a, b in pairs if component[a] == component[b]]
    alike = [(a, b) for a, b in pairs if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))]
    got = ps.similar(np.array(place), np.array(component), np.array([len(s) for s in sets]), np.concatenate(sets), 0.8)
    assert len(got[0]) and groups([*known, *zip(*got)]) == groups(known + alike)
    assert set(zip(*got)) <= {(a, b) for x in alike for a, b in (x, x[::-1])}
