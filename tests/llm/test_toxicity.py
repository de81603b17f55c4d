import random
import zlib

import numpy as np

from pyspark.sql import functions as F

from sparkworks.llm import common, gru, toxicity
from tests.conftest import sf_dir


def test_gradients_match_differences():
    net, rng = gru.Network(), np.random.default_rng(0)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    net.weights["attention"] = rng.normal(0, 1, (2 * gru.SIZE, 1))
    words = toxicity.Words()
    for w in b"the cat sat on a verylongwordindeed here".split():
        words[w]
    found, windows, labels = np.array(words.found), rng.integers(1, 8, (5, 6)), np.array([0, 1, 1, 0, 1.0])
    windows[0, 4:] = windows[1, 1:] = 0

    def loss():
        z = net.forward(net.inputs(net.vectors(found)), windows)
        return np.mean(np.logaddexp(0, z) - labels * z)
    for name, g in net.gradients(found, windows, labels).items():
        for place in list(zip(*np.nonzero(g)))[::max(1, np.count_nonzero(g) // 5)]:
            kept = net.weights[name][place]
            ends = []
            for step in (1e-2, -1e-2):
                net.weights[name][place] = kept + step
                ends.append(loss())
            net.weights[name][place] = kept
            assert abs((ends[0] - ends[1]) / 2e-2 - g[place]) < 1e-4 + 0.01 * abs(g[place]), name


def test_windows_hold_every_word():
    for n in (0, 1, 63, 64, 65, 112, 113, 1000):
        windows = toxicity.Words().windows(b" ".join(b"w%d" % i for i in range(n)))
        assert set(windows.ravel()) - {0} == set(range(1, n + 1)) and (n == 0 or (windows[:, 0] > 0).all())


def test_learns_and_scores_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIT_STEPS", 120)
    rng = random.Random(7)
    plain = [f"w{i}" for i in range(300)]
    rude = ["zork", "zorkish", "zorkly"]  # made-up words that stand for insults

    def text(toxic, n):
        words = rng.choices(plain, k=n)
        for _ in range(toxic * max(1, n // 40)):
            words[rng.randrange(n)] = rng.choice(rude)
        return " ".join(words)
    rows = [(i, text(i % 5 == 0, rng.choice([20, 60, 300]))) for i in range(1500)]
    odd = [(9000, None), (9001, ""), (9002, "... !"), (None, "w1 zork"), (9003, "w2 " * 60_000 + "zork zorkly"), (3, rows[3][1])]
    docs = spark.createDataFrame([(*r, 9) for r in rows + odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1500)] + [(7, None), (1, 0)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    assert len(got) == len(rows + odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    known = [r for r in got if r.doc_id is not None and r.doc_id < 1500]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in known)
    held = [r.predicted == (r.doc_id % 5 == 0) for r in known if r.held_out]
    assert sum(held) >= 0.95 * len(held)
    left = toxicity.without_toxic(docs, labels)
    assert left.dtypes == docs.dtypes and left.count() == sum(r.predicted == 0 for r in got)
    one_kind = toxicity.score_documents(docs, labels.where("toxic = 0"))
    assert one_kind.where("predicted = 1").count() == 0 and one_kind.count() == len(got)
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0


def test_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels).join(labels, "doc_id").where("held_out")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    assert dict(right)[0] > 0.95 and dict(right)[1] > 0.5  # from about 300 toxic documents


def test_reader_frees_what_earlier_steps_hold():
    common.held("an earlier step", lambda: [0] * 1000)
    toxicity.Reader(gru.Network())
    assert "an earlier step" not in common._held
