import math
import random
import re

import numpy as np
from sparkworks.operators.influence import influence
from sparkworks.operators.suggestions import PAIRS_EACH, _hopeful, suggest_links


def test_influence_small_cases(spark):
    # 2 has no outgoing link; 3 links to itself only and 4 stands alone. Slices do not matter.
    edges = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (4, None)], "src long, dst long")
    for links_each in (1, 100):
        got = {r.id: r.influence for r in influence(edges, tolerance=1e-9, slice_links=links_each).collect()}
        assert abs(got[2] - 1.85 * got[1]) < 1e-6 and abs(sum(got.values()) - 1) < 1e-9
        assert abs(got[1] - got[3]) < 1e-9 and abs(got[1] - got[4]) < 1e-9
    assert influence(edges.limit(0)).count() == 0


def test_suggestions_do_not_depend_on_the_split(spark):
    # Made-up graph: two vertices know almost everyone, others share nothing but them.
    rng = random.Random(5)
    rows = [(h, i) for h in (0, 1) for i in range(2, 120) if rng.random() < 0.7]
    rows += [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(7, None), (None, 3), (5, 5)]
    contacts = {}
    for a, b in rows:
        if a is not None and b is not None and a != b:
            contacts.setdefault(a, set()).add(b)
            contacts.setdefault(b, set()).add(a)
    want = set()
    for a in contacts:
        scored = []
        for b in contacts:
            shared = contacts[a] & contacts[b]
            if a != b and b not in contacts[a] and shared:
                scored.append((-round(sum(1 / math.log(len(contacts[c])) for c in shared), 6), b, len(shared)))
        want |= {(a, rank, b, n, -s) for rank, (s, b, n) in enumerate(sorted(scored)[:10], 1)}
    edges = spark.createDataFrame(rows, "src long, dst long")
    for busy in (1, 4, 30, 1000):
        assert {tuple(r) for r in suggest_links(edges, busy_links=busy).collect()} == want
    assert suggest_links(edges.limit(0)).count() == 0
    path = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    assert {tuple(r) for r in suggest_links(path).collect()} == {(1, 1, 3, 1, 1.442695), (3, 1, 1, 1, 1.442695)}


def test_suggestions_count_pairs_without_shuffling_them(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "id long, contact long")
    few = links.selectExpr("id", "contact", "1.5D AS weight")
    busy = spark.createDataFrame([], "id long, busy array<struct<contact:bigint,weight:double>>")
    found = _hopeful(links, few, busy, 10)
    assert {tuple(r) for r in found.collect()} == {(1, 3, 1, 1.5), (3, 1, 1, 1.5)}
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("suggested_id" in keys for keys in dealt)


def test_suggestions_spread_pairs_over_enough_tasks(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "id long, contact long")
    few = links.selectExpr("id", "contact", "1.5D AS weight")
    busy = spark.createDataFrame([], "id long, busy array<struct<contact:bigint,weight:double>>")
    plan = _hopeful(links, few, busy, 10, pairs=70 * PAIRS_EACH)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(id#\d+L?, 70\), REPARTITION_BY_NUM", plan)
    # All pairs are sorted once, for the window; the join needs no order of its own.
    assert len(re.findall(r"Sort \[id#\d+L? ASC NULLS FIRST", plan)) <= 2


def test_influence_needs_few_repetitions(spark, monkeypatch):
    # Made-up graph of mutual links: a star at one end of a long chain. Plain repetition takes over 50 rounds.
    pairs = [(i, i + 1) for i in range(300)] + [(0, i) for i in range(400, 460)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, eager=True: stored.append(df) or checkpoint(df, eager))
    assert abs(sum(r.influence for r in influence(edges).collect()) - 1) < 1e-9
    assert len(stored) < 40
