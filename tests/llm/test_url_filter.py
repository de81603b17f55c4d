import os
import random

import duckdb
import pytest

from sparkworks.llm import jobs, url_filter


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c < "\x80" else c for c in rest[:cut]), rest[cut:]
    path = path[:min([path.index(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


# Made-up urls, some of them broken.
ODD = [None, "", "no scheme.org/", "://", "http://ORG/x", "http://a.org", "http://a.org?x=/", "http://.org/", "http://org./",
       "ftp://x://org/", "http://É.example.org/es/É", "http://example.org/es", "http://notexample.org/es/1", "http://a.com/de/#/fr/",
       "http://b.com//de/", "http://a.org/\n/x?y", "http://example.org/en/1" + "9" * 5000]


@pytest.mark.parametrize("n", [0, 5, 300])
def test_verdicts_match_plain_form(spark, n):
    rng = random.Random(n)
    name = lambda: ".".join(rng.choices(["a", "b", "c", "org"], k=rng.randrange(1, 4)))
    start = lambda: "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))
    rules = jobs.URL_RULES if n == 5 else [(name(), start(), v) for _ in range(n) for v in [rng.choice(["allow", "block"])]]
    urls = ODD + [f"http://{name()}{start()}{rng.choice(['', '?q', 'z'])}" for _ in range(500)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, rules).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert url_filter.judge(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_however_small_its_filters(spark, monkeypatch):
    listed = spark.range(0, 3000, 3).selectExpr("string(id) key")
    everything = spark.range(3000).selectExpr("string(id) key")
    test = url_filter.cascade(listed, everything, 1)
    assert everything.where(test(everything.key)).count() == 1000
    assert everything.where(test(everything.key) & (everything.key.cast("int") % 3 != 0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_match_sql(spark, folder):
    from tests.conftest import sf_dir
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(sf_dir(folder), 'pages.parquet')}'")
    result = jobs.judged_urls(spark, sf_dir(folder))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(con.execute(jobs.JUDGED_URLS_SQL).fetchall(), key=str)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Join", "Exchange", "Python", "Arrow"))
