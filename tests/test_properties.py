"""Laws checked on generated inputs: the ordered scans against brute force,
splits, upserts and graph distances."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sparkworks.operators.ordered import prefix_aggregate, record_highs, sequence_position
from sparkworks.operators.tables import apply_changes

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 7))
def test_prefix_scans_match_brute_force(spark, rows, parts):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, seq long, v long").repartition(3)
    got_max = {r.seq: r.m for r in prefix_aggregate(df, ["g"], ["seq"], "v", "max", "m", inclusive=False,
                                                     partitions=parts).collect()}
    got_pos = {r.seq: (r.p, r.n) for r in sequence_position(df, ["g"], ["seq"], "p", total_col="n",
                                                              partitions=parts).collect()}
    got_glob = {r.seq: r.p for r in sequence_position(df, [], ["seq"], "p", partitions=parts).collect()}
    frame = pd.DataFrame(data, columns=["g", "seq", "v"]).sort_values("seq")
    seen = {}
    counts = frame.groupby("g").size().to_dict()
    for k, (g, seq, v) in enumerate(frame.itertuples(index=False)):
        before = seen.get(g, [])
        assert got_max[seq] == (max(before) if before else None)
        assert got_pos[seq] == (len(before) + 1, counts[g])
        assert got_glob[seq] == k + 1
        seen[g] = before + [v]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-9, 9)), min_size=1, max_size=40),
       floor=st.one_of(st.none(), st.integers(-3, 3)))
def test_record_highs_match_brute_force(spark, values, floor):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "c long, seq long, v long")
    got = sorted(r.seq for r in record_highs(df, ["c"], ["seq"], "v", floor=floor, partitions=3).collect())
    want, best = [], None
    for i, v in enumerate(values):
        if v is None:
            continue
        if (best is None or v > best) and (floor is None or v > floor):
            want.append(i)
        best = v if best is None else max(best, v)
    assert got == want


@SETTINGS
@given(ops=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["upsert", "delete"]),
                              st.integers(0, 5)), max_size=12))
def test_apply_changes_idempotent(spark, ops):
    base = spark.createDataFrame([("a", "x", 0), ("b", "y", 0)], "k string, v string, t int")
    changes = spark.createDataFrame([(i, k, op, f"v{i}", t + 1) for i, (k, op, t) in enumerate(ops)],
                                    "cid int, k string, op string, v string, t int")
    once = apply_changes(base, changes, "k", ["t", "cid"], ["v"], "t", change_id="cid", time_out="t")
    twice = apply_changes(once, changes, "k", ["t", "cid"], ["v"], "t", change_id="cid", time_out="t")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_hot_group_is_cut_into_slices(spark):
    from pyspark.sql import functions as F

    from sparkworks.operators.ordered import _slices
    hot = spark.range(0, 3000).select(F.lit(1).cast("long").alias("call_id"), F.col("id").alias("seq"))
    cold = spark.range(0, 300).select((F.col("id") % 10 + 2).alias("call_id"), F.col("id").alias("seq"))
    df = hot.unionByName(cold).withColumn("number", F.col("seq") % 97)
    sliced = _slices(df, ["call_id", "seq"], 8)
    spread = sliced.filter("call_id = 1").select("_slice").distinct().count()
    assert spread >= 4
    highs = record_highs(df, ["call_id"], ["seq"], "number", floor=None, partitions=8)
    got = {r.seq for r in highs.filter("call_id = 1").collect()}
    want, best = set(), None
    for s in range(3000):
        v = s % 97
        if best is None or v > best:
            want.add(s)
            best = v if best is None else max(best, v)
    assert got == want
