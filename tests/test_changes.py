from pyspark.sql import functions as F

from sparkworks.functions import json as J
from sparkworks.operators.changes import partition_lag, split_key_value, with_event_fields
from sparkworks.plans import changes

from .sqlcheck import assert_same, duck, rows_of_sql


def test_change_jobs_match_sql(spark, base, odd):
    for d in (base, odd):
        con = duck(d)
        assert_same(changes.change_validation(spark, d), con, changes.CHANGE_VALIDATION_SQL)
        assert_same(changes.bot_share_by_domain(spark, d), con, changes.BOT_SHARE_BY_DOMAIN_SQL)
        assert_same(changes.replay_from_offsets(spark, d), con, changes.REPLAY_FROM_OFFSETS_SQL, ordered=True)


def test_editors_estimate_within_bounds(spark, base):
    con = duck(base)
    exact = dict(rows_of_sql(con, f"SELECT domain, count(DISTINCT editor) FROM ({changes.FIRST_EVENTS_SQL}) "
                                  "WHERE editor IS NOT NULL GROUP BY domain"))
    est = {r.domain: r.editors_estimate for r in changes.distinct_editors_per_domain_approx(spark, base).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_labels_small_case(spark):
    # Made-up event texts covering each label rule.
    df = spark.createDataFrame([('{"bot":true}',), ('{"bot":null}',), ("{}",), ("{x",), ('{"bot":"true"}',),
                                ('{"bot":0}',), ('{"bot":7}',), ('[1]',)], "value string")
    got = [r.l for r in df.select(J.flag_label(J.parse(F.col("value"))).alias("l")).collect()]
    assert got == ["bot", "non-bot", "", "", "bot", "non-bot", "bot", ""]


def test_validation_reasons(spark):
    # Made-up envelope values, including deliberately broken JSON.
    df = spark.createDataFrame([('{"meta":{"id":"a"}}',), ('{"meta":{"id":""}}',), ('{"meta":{"id":5}}',),
                                ("{broken",), ('{"meta":{}}',)], "value string")
    got = [(r.meta_id, r.reason) for r in with_event_fields(df).collect()]
    assert got == [("a", None), ("", "missing_id"), (None, "missing_id"), (None, "malformed_json"),
                   (None, "missing_id")]


def test_key_value_and_lag(spark):
    lines = spark.createDataFrame([("k:v:w",), ("novalue",), (":x",)], "value string")
    got = [tuple(r) for r in split_key_value(lines).collect()]
    assert got == [("k", "v:w", False), (None, None, True), ("", "x", False)]
    env = spark.createDataFrame([("t", 0, 0), ("t", 0, 4), ("t", 1, 2)], "topic string, partition int, offset long")
    committed = spark.createDataFrame([("t", 0, 3), ("t", 9, 1)], "topic string, partition int, offset long")
    rows = sorted(tuple(r) for r in partition_lag(env, committed).collect())
    assert rows == [("t", 0, 5, 3, 2), ("t", 1, 3, None, None)]


def test_replay_from_given_offsets_matches_sql(spark, base):
    con = duck(base)
    got = changes.replay_from_offsets(spark, base, starts={0: 5, 2: 40})
    sql = changes.REPLAY_FROM_OFFSETS_SQL.replace(
        "FROM change_envelopes",
        'FROM change_envelopes WHERE NOT ((partition = 0 AND "offset" < 5) OR (partition = 2 AND "offset" < 40))')
    assert_same(got, con, sql, ordered=True)


def test_separators_are_taken_literally(spark):
    for sep in ("'", "\\", "=>"):
        lines = spark.createDataFrame([(f"key{sep}a{sep}b",), (f"key{sep}",), ("none",), (None,)], "value string")
        assert [tuple(r) for r in split_key_value(lines, sep=sep).collect()] == [
            ("key", f"a{sep}b", False), ("key", "", False), (None, None, True), (None, None, True)]
