import datetime as dt
import random

import pytest

from sparkworks.functions.logs import referer
from sparkworks.operators.calendar import fill_days
from sparkworks.plans import logs, readings
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_station_days_match_sql(spark, folder):
    rows = assert_same(readings.station_daily_temperatures(spark, sf_dir(folder)), duck(sf_dir(folder)),
                       readings.STATION_DAILY_TEMPERATURES_SQL)
    assert rows


def test_gaps_are_filled_along_a_line(spark):
    days = spark.createDataFrame([("a", dt.date(2025, 2, 27), 10), ("a", dt.date(2025, 3, 2), 13), ("b", dt.date(2025, 1, 1), 5)],
                                 "k string, day date, v int")
    got = sorted(map(tuple, fill_days(days, ["k"], "day", "v").collect()))
    assert got == [("a", dt.date(2025, 2, 27), 10, False), ("a", dt.date(2025, 2, 28), 11, True), ("a", dt.date(2025, 3, 1), 12, True),
                   ("a", dt.date(2025, 3, 2), 13, False), ("b", dt.date(2025, 1, 1), 5, False)]
    assert fill_days(days.limit(0), ["k"], "day", "v").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broken_links_match_sql(spark, folder):
    columns = ["endpoint", "last_ok", "broken_since", "misses", "hosts", "top_referer"]
    found = logs.broken_links(spark, sf_dir(folder))
    assert found.columns == columns
    assert assert_same(found, duck(sf_dir(folder)), logs.BROKEN_LINKS_SQL)


def test_referer(spark):
    start = 'h - - [01/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 404 '  # lines made up for this test
    ends = {'12 "http://a/" "agent"': "http://a/", "-": None, '- "-" "x"': None, '5 ""': None, '5  "http://a/"': None, '5 "cut': None}
    lines = spark.createDataFrame([(start + end, want) for end, want in ends.items()], "value string, want string")
    assert all(r.got == r.want for r in lines.select("want", referer(lines["value"]).alias("got")).collect())


def within(links, people, most=10):
    """Ordered pairs within each distance, by a search from every vertex."""
    after = {}
    for a, b in links:
        after.setdefault(a, set()).add(b)
    totals = [0] * most
    for start in people:
        seen, edge = {start}, {start}
        for k in range(most):
            edge = {b for a in edge for b in after.get(a, ())} - seen
            seen |= edge
            totals[k] += len(seen) - 1
    return totals
