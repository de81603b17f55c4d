"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem",
          "ratings", "films", "people", "graph_lines", "readings", "posts", "post_changes",
          "access_log", "change_envelopes", "user_payloads", "rpc_messages", "estates"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_py"):
        return v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, (i, g, w)
    else:
        cg, cw = Counter(got), Counter(want)
        diff_g = cg - cw
        diff_w = cw - cg
        assert not diff_g and not diff_w, (list(diff_g.items())[:5], list(diff_w.items())[:5])
    return got
