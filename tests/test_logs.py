from collections import Counter


from sparkworks.plans import logs

from .sqlcheck import assert_same, duck, rows_of_sql


def test_log_jobs_match_sql(spark, base):
    con = duck(base)
    assert_same(logs.parse_access_log(spark, base), con, logs.PARSE_ACCESS_LOG_SQL)
    assert_same(logs.hourly_endpoint_traffic(spark, base), con, logs.HOURLY_ENDPOINT_TRAFFIC_SQL)
    assert_same(logs.top_hosts_by_bytes(spark, base), con, logs.TOP_HOSTS_BY_BYTES_SQL, ordered=True)
    assert_same(logs.top_endpoints_approx(spark, base), con, logs.TOP_ENDPOINTS_APPROX_SQL, ordered=True)


def test_parse_small_cases(spark):
    from sparkworks.functions.logs import parse_access_log
    # Made-up log lines, some deliberately truncated or empty.
    lines = [
        'localhost - - [01/Mar/2026:00:00:07 +0100] "GET /a HTTP/1.1" 200 -',
        'h1 - - [01/Mar/2026:00:00:07 -0300] "GET /b" 404 12 "ref" "agent"',
        'h2 - - [01/Mar/2026:00:00:07 +0000] "-" 400 0',
        'truncated - - [01/Mar/2026:00:0',
        '',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r.value: r for r in parse_access_log(df).collect()}
    a = got[lines[0]]
    assert (a.host, str(a.ts), a.content_size, a.status) == ("localhost", "2026-02-28 23:00:07", None, 200)
    b = got[lines[1]]
    assert (str(b.ts), b.endpoint, b.protocol, b.content_size) == ("2026-03-01 03:00:07", "/b", None, 12)
    c = got[lines[2]]
    assert (c.method, c.endpoint, c.status) == (None, None, 400)
    assert got[lines[3]].host is None and got[lines[4]].ts is None


def test_sketches_within_bounds(spark, base):
    con = duck(base)
    exact = dict(rows_of_sql(con, f"""
        WITH parsed AS ({logs.PARSED_ACCESS_LOG_SQL})
        SELECT CAST(ts AS DATE), count(DISTINCT host) FROM parsed
        WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY 1"""))
    est = {r.day: r.hosts_estimate for r in logs.distinct_hosts_per_day_approx(spark, base).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n
    sizes = {}
    for day, size in rows_of_sql(con, f"""
        WITH parsed AS ({logs.PARSED_ACCESS_LOG_SQL})
        SELECT CAST(ts AS DATE), content_size FROM parsed
        WHERE ts IS NOT NULL AND content_size IS NOT NULL"""):
        sizes.setdefault(day, []).append(size)
    for r in logs.content_size_quantiles_approx(spark, base).collect():
        values = sorted(sizes[r.day])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_partitioned_sink_laws(spark, base):
    df = logs.access_log_partitioned_sink(spark, base)
    from collections import defaultdict
    parsed = {r.value: r.host for r in logs.parse_access_log(spark, base).select("value", "host").collect()}
    buckets = defaultdict(set)
    rows = df.collect()
    total = spark.read.parquet(f"{base}/access_log.parquet").count()
    assert len(rows) == total
    for r in rows:
        buckets[parsed[r.value]].add(r.bucket)
        assert 0 <= r.bucket < 3
    assert all(len(b) == 1 for b in buckets.values())
    even = logs.access_log_partitioned_sink(spark, base, n=3, key=None)
    sizes = Counter(r.bucket for r in even.collect())
    assert sum(sizes.values()) == total and max(sizes.values()) - min(sizes.values()) <= 1
    multi = spark.read.parquet(f"{base}/access_log.parquet").repartition(5)
    from sparkworks.sources.files import balanced_buckets
    sizes = Counter(r.bucket for r in balanced_buckets(multi, 4).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_utc_grouping_under_another_session_zone(spark, base):
    from sparkworks.plans import streams
    con = duck(base)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hourly = logs.hourly_endpoint_traffic(spark, base).collect()
        days = {r.day for r in logs.distinct_hosts_per_day_approx(spark, base).collect()}
        windows = streams.domain_edit_windows(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {tuple(r) for r in con.execute(logs.HOURLY_ENDPOINT_TRAFFIC_SQL).fetchall()}
    assert {(r.hour.replace(tzinfo=None) if r.hour.tzinfo else r.hour, r.endpoint, r.requests, r.bytes, r.errors)
            for r in hourly} == {(h.replace(tzinfo=None), *rest) for h, *rest in want}
    want_days = {d for (d,) in con.execute(
        f"WITH parsed AS ({logs.PARSED_ACCESS_LOG_SQL}) SELECT DISTINCT CAST(ts AS DATE) FROM parsed "
        "WHERE ts IS NOT NULL AND host IS NOT NULL").fetchall()}
    assert days == want_days
    assert len(windows) == len(con.execute(streams.DOMAIN_EDIT_WINDOWS_SQL).fetchall())
