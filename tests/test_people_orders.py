from sparkworks.plans import orders, people

from .sqlcheck import assert_same, duck


def test_customer_spend_matches_sql_and_check_totals(spark, base, small):
    for d, rows, total in [(small, 150, "374446791.61"), (base, 1500, "3758439620.06")]:
        df = orders.customer_spend(spark, d)
        got = assert_same(df, duck(d), orders.CUSTOMER_SPEND_SQL, ordered=True)
        assert len(got) == rows
        assert str(sum(r[1] for r in got)) == total


def test_people_jobs_match_sql(spark, base):
    con = duck(base)
    assert_same(people.people_over_age(spark, base), con, people.PEOPLE_OVER_AGE_SQL)
    assert_same(people.friends_by_age_mean(spark, base), con, people.FRIENDS_BY_AGE_MEAN_SQL, ordered=True)
    assert_same(people.friends_by_age_truncated(spark, base), con,
                people.FRIENDS_BY_AGE_TRUNCATED_SQL, ordered=True)
    assert_same(people.teenagers(spark, base), con, people.TEENAGERS_SQL)
    assert_same(people.people_count_by_age(spark, base), con, people.PEOPLE_COUNT_BY_AGE_SQL, ordered=True)


def test_people_jobs_on_odd_rows(spark, odd):
    con = duck(odd)
    assert_same(people.friends_by_age_mean(spark, odd), con, people.FRIENDS_BY_AGE_MEAN_SQL, ordered=True)
    assert_same(people.people_count_by_age(spark, odd), con, people.PEOPLE_COUNT_BY_AGE_SQL, ordered=True)


def test_mean_rounding_small_case(spark):
    from sparkworks.operators.relational import mean_by_key, truncated_mean_by_key
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, -1), (2, -2), (2, -2)], "k int, v int")
    got = {r.k: (r.avg_rounded, r.n) for r in mean_by_key(df, "k", "v").collect()}
    assert got == {1: (1.67, 3), 2: (-1.67, 3)}
    tr = {r.k: r.avg_int for r in truncated_mean_by_key(df, "k", "v").collect()}
    assert tr == {1: 1, 2: -1}


def test_cohort_retention(spark, base, odd):
    for folder in (base, odd):
        rows = assert_same(orders.customer_cohort_retention(spark, folder), duck(folder), orders.CUSTOMER_COHORT_RETENTION_SQL)
        assert all(r[4] == 1 for r in rows if r[1] == 0)
