import datetime as dt
import random

from sparkworks.operators.sessions import sessions
from sparkworks.plans import logs

from .sqlcheck import assert_same, duck

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def plain(rows, gap):
    """Sessions by one pass over each key's events in time order."""
    out = []
    for key in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        runs = [[mine[0]]]
        for r in mine[1:]:
            if (r[1] - runs[-1][-1][1]).total_seconds() <= gap:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in runs:
            first, last = run[0][1], run[-1][1]
            label = lambda at: min((r[3] for r in run if r[1] == at and r[3] is not None), default=None)
            sizes = [r[2] for r in run if r[2] is not None]
            out.append((key, first, last, len(run), sum(sizes) if sizes else None, label(first), label(last)))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_sessions_match_one_pass(spark):
    # Made-up events: pauses of exactly the gap, ties, nulls, copies and one busy key.
    rng = random.Random(1)
    rows = [(rng.choice("abc"), START + dt.timedelta(seconds=rng.randrange(0, 90_000)), rng.choice([None, 1, 5]),
             rng.choice([None, "x", "y", "é"])) for _ in range(300)]
    rows += [("busy", START + dt.timedelta(seconds=s // 3), 2, "p") for s in range(4000)]
    rows += [("edge", START + dt.timedelta(seconds=s, microseconds=m), 1, "q")
             for s, m in [(-7, 0), (1793, 0), (3593, 0), (5393, 1), (5393, 1)]]
    frame = spark.createDataFrame(rows, "who string, at timestamp, size long, page string")
    for gap in (1800, 60, 0, 0.5):
        got = [(r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), *r[3:])
               for r in sessions(frame, "who", "at", gap, "size", "page").collect()]
        assert sorted(got, key=lambda r: (r[0], r[1])) == plain(rows, gap)


def test_host_sessions_match_sql(spark, base, odd):
    for folder in (base, odd):
        assert_same(logs.host_sessions(spark, folder), duck(folder), logs.HOST_SESSIONS_SQL)
