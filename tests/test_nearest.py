import math
import random

import pytest

from sparkworks.operators import nearest
from sparkworks.plans import estates
from tests.conftest import sf_dir
from tests.sqlcheck import assert_same, duck

POINT = "id long, lat double, lon double, time double, value double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparables_match_sql(spark, folder):
    assert assert_same(estates.estate_comparables(spark, sf_dir(folder)), duck(sf_dir(folder)), estates.ESTATE_COMPARABLES_SQL)


def metres(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p[1:3]) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return round(2 * nearest.RADIUS_M * math.asin(min(1, math.sqrt(h))), 2)


def compare_all(points, k):
    found = {}
    for a in points:
        near = sorted((metres(a, b), -b[3], b[0], b[4]) for b in points if b[3] < a[3] and b[4] is not None)[:k]
        found |= {(a[0], i): (b[2], b[0], b[3]) for i, b in enumerate(near, 1)}
    return found


def test_crowded_places_poles_and_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALLEST_BLOCK", 16)
    rng = random.Random(3)
    places = [(25.0, 121.5)] * 300 + [(25.0, 121.5 + rng.random() / 1000) for _ in range(150)]
    places += [(rng.choice([-90, -89.9, 0, 90, 89.9]), rng.choice([-180, 180, 179.9, -179.9, 0])) for _ in range(100)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    points = [(i, float(lat), float(lon), float(rng.randrange(40)), None if i % 7 == 0 else float(i))
              for i, (lat, lon) in enumerate(places)]
    got = {(r.for_id, r.rank): (r.id, r.distance_m, r.value)
           for r in nearest.nearest_earlier(spark.createDataFrame(points, POINT).repartition(5), 3).collect()}
    want = compare_all(points, 3)
    assert got.keys() == want.keys()
    # At rounding borders two formulas may differ by a centimetre.
    assert all(abs(got[key][1] - want[key][1]) < 0.011 for key in want)
    assert sum(got[key] != want[key] for key in want) <= len(want) / 200


def test_no_points(spark):
    none = spark.createDataFrame([], POINT)
    assert nearest.nearest_earlier(none).count() == 0
    lone = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 5.0), (2, 0.0, 0.0, 1.0, 5.0)], POINT)
    assert nearest.nearest_earlier(lone).count() == 0


def test_points_meet_few_blocks_and_no_side_is_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALLEST_BLOCK", 16)
    best = nearest._best
    rng = random.Random(5)
    points = [(i, rng.gauss(25, 0.02), rng.gauss(121, 0.02), float(rng.randrange(24)), 1.0) for i in range(4000)]
    visits = spark.sparkContext.accumulator(0)

    def counted(k):
        run = best(k)

        def count(batches):
            for batch in batches:
                visits.add(len(batch["for_id"].flatten()))
                yield from run(iter([batch]))
        return count

    monkeypatch.setattr(nearest, "_best", counted)
    found = nearest.nearest_earlier(spark.createDataFrame(points, POINT))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    found.collect()
    assert visits.value < 10 * len(points)
