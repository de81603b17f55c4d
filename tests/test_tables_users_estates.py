import math

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sparkworks.operators.tables import apply_changes, read_records
from sparkworks.plans import estates, posts, users

from .sqlcheck import assert_same, duck


def test_post_jobs_match_sql(spark, base, odd):
    for d in (base, odd):
        con = duck(d)
        assert_same(posts.post_apply_changes(spark, d), con, posts.POST_APPLY_CHANGES_SQL)
        assert_same(posts.post_read(spark, d), con, posts.POST_READ_SQL)
        assert_same(posts.post_insert_with_ids(spark, d), con, posts.POST_INSERT_WITH_IDS_SQL)
        assert_same(posts.post_documents_sink(spark, d), con, posts.POST_DOCUMENTS_SINK_SQL)


def test_apply_changes_is_idempotent_and_reads_by_id(spark):
    base = spark.createDataFrame([("a", "x", 1), ("b", "y", 1)], "k string, v string, t int")
    ch = spark.createDataFrame([(1, "a", "upsert", "x2", 5), (2, "a", "delete", None, 4), (3, "c", "delete", None, 9),
                                (4, "d", "upsert", None, 2), (4, "d", "upsert", None, 2)],
                               "cid int, k string, op string, v string, t int")
    once = apply_changes(base, ch, "k", ["t", "cid"], ["v"], "t", change_id="cid", time_out="u")
    got = sorted(map(tuple, once.collect()))
    assert got == [("a", "x2", 5), ("b", "y", 1), ("d", None, 2)]
    twice = apply_changes(once.withColumnRenamed("u", "t"), ch, "k", ["t", "cid"], ["v"], "t", change_id="cid",
                          time_out="u")
    assert sorted(map(tuple, twice.collect())) == got
    picked = sorted(r.k for r in read_records(once, "k", ["b", "b", "zz", "A"]).collect())
    assert picked == ["b"]


def test_user_jobs_match_sql(spark, base, odd):
    for d in (base, odd):
        con = duck(d)
        assert_same(users.user_profile_load(spark, d), con, users.USER_PROFILE_LOAD_SQL)
        assert_same(users.user_profiles_all_results(spark, d), con, users.USER_PROFILES_ALL_RESULTS_SQL)
        assert_same(users.user_profiles_csv_export(spark, d), con, users.USER_PROFILES_CSV_EXPORT_SQL)


def test_user_reasons_small_case(spark):
    # Made-up API responses, one per rejection rule.
    good = '{"results":[{"name":{"first":" Ann","last":"B"},"location":{"country":"X, Y"},' \
           '"login":{"username":"u","password":"p"},"email":"e@x"}]}'
    rows = [(1, 200, good), (2, 500, good), (3, 429, None), (4, 200, ""), (5, 200, "{trunc"),
            (6, 200, '{"results":[]}'), (7, 200, good.replace('"email":"e@x"', '"email":null'))]
    df = spark.createDataFrame(rows, "request_id long, status int, body string")
    got = {r.request_id: r.reason for r in users.first_result_profiles(df).collect()}
    assert got == {1: None, 2: "http_status", 3: "http_status", 4: "malformed", 5: "malformed",
                   6: "no_result", 7: "missing_field"}


def test_estates_split_laws(spark, base):
    d = base.replace("sf0.01", "sf0.1")
    split = estates.estates_split(spark, d)
    again = estates.estates_split(spark, d)
    a = {(r.deal_id, r.part) for r in split.select("deal_id", "part").collect()}
    b = {(r.deal_id, r.part) for r in again.repartition(7).select("deal_id", "part").collect()}
    assert a == b
    parts = {}
    for deal, part in a:
        parts.setdefault(deal, set()).add(part)
    assert all(len(p) == 1 for p in parts.values())
    n = len(parts)
    assert n >= 10000
    share0 = sum(1 for p in parts.values() if 0 in p) / n
    assert abs(share0 - 0.5) <= 0.02
    assert split.count() == spark.read.parquet(f"{d}/estates.parquet").count()


def test_feature_vectors_and_models(spark, base):
    obs = Observation("features")
    vec = estates.estates_feature_vectors(spark, base, observation=obs)
    rows = vec.collect()
    total = spark.read.parquet(f"{base}/estates.parquet")
    complete = total.dropna(subset=["house_age", "distance_to_station", "stores", "price_per_area"]).count()
    assert len(rows) == complete
    assert obs.get["rows_left_out"] == total.count() - complete
    assert all(len(r.features) == 3 for r in rows)
    for job in (estates.linear_regression_holdout, estates.tree_regression_holdout):
        pred = job(spark, base).collect()
        train = (estates.estates_split(spark, base).filter("part = 0")
                 .dropna(subset=["house_age", "distance_to_station", "stores", "price_per_area"]))
        mean = train.agg(F.avg("price_per_area")).first()[0]
        assert pred and all(math.isfinite(r.prediction) for r in pred)
        rmse = math.sqrt(sum((r.prediction - r.label) ** 2 for r in pred) / len(pred))
        base_rmse = math.sqrt(sum((mean - r.label) ** 2 for r in pred) / len(pred))
        assert rmse < base_rmse
        assert sorted(map(tuple, job(spark, base).collect())) == sorted(map(tuple, pred))


def test_user_load_can_hash_a_column(spark, small):
    import hashlib
    plain = {r.request_id: r.password for r in users.user_profile_load(spark, small).collect()}
    hashed = {r.request_id: r.password for r in users.user_profile_load(spark, small, hash_columns=["password"]).collect()}
    assert plain.keys() == hashed.keys() and plain
    assert all(hashed[k] == hashlib.sha256(v.encode()).hexdigest() for k, v in plain.items())


def test_insert_twice_keeps_one_copy(spark, small):
    import tempfile
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/collection"
    first = posts.post_insert_with_ids(spark, small, target=target).count()
    again = posts.post_insert_with_ids(spark, small, target=target)
    assert again.count() == first == again.select("new_id").distinct().count()


def test_post_read_by_ids(spark, base):
    state = {r.post_id: r for r in posts.post_read(spark, base).collect()}
    some = sorted(state)[:3]
    got = posts.post_read(spark, base, ids=some + [some[0], "no-such-id", some[1].upper()]).collect()
    assert sorted(r.post_id for r in got) == some
