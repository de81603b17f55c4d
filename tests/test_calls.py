import math

import pandas as pd

from sparkworks.functions.primes import factorise
from sparkworks.operators.ordered import record_highs
from sparkworks.plans import calls

from .sqlcheck import assert_same, duck


def test_call_jobs_match_sql(spark, base):
    con = duck(base)
    assert_same(calls.call_sums(spark, base), con, calls.CALL_SUMS_SQL)
    assert_same(calls.call_averages(spark, base), con, calls.CALL_AVERAGES_SQL)
    assert_same(calls.call_record_highs(spark, base), con, calls.CALL_RECORD_HIGHS_SQL)
    assert_same(calls.call_square_roots(spark, base), con, calls.CALL_SQUARE_ROOTS_SQL)
    assert_same(calls.greet_many_times(spark, base), con, calls.GREET_MANY_TIMES_SQL)
    assert_same(calls.long_greet_concat(spark, base), con, calls.LONG_GREET_CONCAT_SQL)


def test_call_jobs_on_odd_rows(spark, odd):
    con = duck(odd)
    assert_same(calls.call_sums(spark, odd), con, calls.CALL_SUMS_SQL)
    assert_same(calls.long_greet_concat(spark, odd), con, calls.LONG_GREET_CONCAT_SQL)


def test_prime_factors_multiply_back(spark, base):
    rows = calls.call_prime_factors(spark, base).collect()
    by_msg = {}
    for r in rows:
        by_msg.setdefault((r.call_id, r.seq), []).append((r.pos, r.factor))
    con = duck(base)
    numbers = dict(((c, s), n) for c, s, n in con.execute(
        "SELECT DISTINCT call_id, seq, number FROM rpc_messages WHERE method = 'Primes' AND number >= 2").fetchall())
    assert by_msg.keys() == numbers.keys()
    for key, fs in by_msg.items():
        fs.sort()
        assert [p for p, _ in fs] == list(range(1, len(fs) + 1))
        factors = [f for _, f in fs]
        assert factors == sorted(factors)
        assert math.prod(factors) == numbers[key]


def test_small_cases(spark):
    assert list(factorise(pd.Series([120], dtype="Int64"))[0]) == [2, 2, 2, 3, 5]
    df = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate([4, 7, 2, 19, 4, 6, 32])] +
                               [(2, i + 1, v) for i, v in enumerate([-3, -1, 0])], "call_id long, seq long, number long")
    got = sorted((r.call_id, r.number) for r in record_highs(df, ["call_id"], ["seq"], "number", 0).collect())
    assert got == [(1, 4), (1, 7), (1, 19), (1, 32)]
    free = sorted((r.call_id, r.number) for r in record_highs(df, ["call_id"], ["seq"], "number", None).collect())
    assert (2, -3) in free and (2, -1) in free and (2, 0) in free
