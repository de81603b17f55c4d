from sparkworks.plans import posts

from .sqlcheck import assert_same, duck


def test_version_history(spark, base, odd):
    for folder in (base, odd):
        con = duck(folder)
        rows = assert_same(posts.post_version_history(spark, folder), con, posts.POST_VERSION_HISTORY_SQL)
        now = {(r[0], r[5]) for r in rows if r[6] is None}
        assert now == {(r.post_id, r.updated_at) for r in posts.post_apply_changes(spark, folder).collect()}


def test_key_terms(spark, base, odd):
    for folder in (base, odd):
        assert_same(posts.post_key_terms(spark, folder), duck(folder), posts.POST_KEY_TERMS_SQL)


def test_frequent_terms_score_alike_either_way(spark):
    from sparkworks.operators.text import key_terms
    # Made-up texts: one word stands in all of them.
    texts = [(i, f"The word{i % 7} Other{i} the") for i in range(50)] + [(99, None), (98, " - ")]
    frame = spark.createDataFrame(texts, "id int, text string")
    few, many = ({tuple(r) for r in key_terms(frame, "id", "text", 3, n).collect()} for n in (1, 10_000))
    assert few == many and len(few) == 150 and {(r[4], r[5]) for r in few if r[2] == "the"} == {(50, 0.0)}
