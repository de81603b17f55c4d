import random

import pytest

from sparkworks.operators.ordered import prefix_aggregate


@pytest.mark.parametrize("groups,partitions", [(["g", "h"], 5), (["g"], 64), ([], 7)])
@pytest.mark.parametrize("how,fold", [("sum", sum), ("max", max), ("min", min)])
def test_prefixes_match_one_pass(spark, groups, partitions, how, fold):
    # Made-up rows: one group has most of them, keys and values may be null.
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b"] + ["hot"] * 9), rng.choice([None, 1]), i, rng.choice([None, 1, 5, -3]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, h int, i long, v int")
    at = [["g", "h"].index(c) for c in groups]
    key = lambda r: tuple(r[j] for j in at)
    got = prefix_aggregate(df, groups, ["i"], "v", how, "p", inclusive=False, total_col="t", partitions=partitions)
    assert got.columns == ["g", "h", "i", "v", "p", "t"]
    got = {r.i: (r.p, r.t) for r in got.collect()}
    assert len(got) == len(rows)
    for r in rows:
        same = [x for x in rows if key(x) == key(r) and x[3] is not None]
        before, all_ = [x[3] for x in same if x[2] < r[2]], [x[3] for x in same]
        assert got[r[2]] == (fold(before) if before else 0 if how == "sum" else None, fold(all_) if all_ else None)


def test_slices_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id % 3 g", "id i")
    plan = prefix_aggregate(df, ["g"], ["i"], "i", "sum", "p")._jdf.queryExecution().executedPlan().toString()
    reads = plan[:plan.index("BroadcastExchange")]
    assert "Bucketed: true" in plan and "Exchange" not in reads
