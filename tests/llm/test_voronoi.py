import math
import random

import pytest

from sparkworks.llm import voronoi


def plain(rows, k=5, every=50):
    ints = {(i, tuple(math.floor(256 * float(x)) for x in v)) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in ints:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ints if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(voronoi, "BLOCK", 40)
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0] * 6) for i in range(400, 700)]  # one very common vector
    rows += [(i, rows[i][1]) for i in (0, 50, 7)]
    rows += [(800, None), (801, [None] * 6), (802, [float("nan")] * 6), (850, [float("inf")] * 6), (900, []), (None, [1.0] * 6)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    assert sorted(map(tuple, voronoi.top_k(frame).collect())) == plain(rows)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, voronoi.top_k(few).collect())) == plain(rows[:3])
    assert voronoi.top_k(few.limit(0)).count() == 0


def test_large_scores_are_exact(spark):
    # Scores of about 2^60 that differ by one or two.
    rows = [(0, [2.0**22, 2.0**-8])] + [(i, [2.0**22, i / 256]) for i in range(1, 40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, voronoi.top_k(frame).collect())) == plain(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vectors_match_all_pairs(spark, folder):
    from tests.conftest import sf_dir
    frame = spark.read.parquet(f"{sf_dir(folder)}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]
    assert sorted(map(tuple, voronoi.top_k(frame).collect())) == plain(rows)
