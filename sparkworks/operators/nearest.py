"""The nearest earlier points of every point on a globe, for tables of any size and density.

Points are sorted along a curve through latitude and longitude and cut into blocks of
neighbours. Each block is summed up by its centre, its reach, the box around it and its
first points in time. From these summaries and from the other points of its own block, a point knows how far
its answer can be at most, and meets only the blocks that reach into that distance. All work on points is done block by
block, so a place with a large share of all points costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import scratch_dir

RADIUS_M = 6_371_000.0
# Distances are rounded to centimetres, so blocks that are farther by less than that still count.
SLACK = 0.02 / RADIUS_M
SMALLEST_BLOCK = 256
# Distances computed at once in a task.
CELLS_AT_ONCE = 1_000_000

BLOCK = ("block long, id array<long>, lat array<double>, lon array<double>, time array<double>, value array<double>, "
         "offered array<boolean>, centre array<double>, reach double, box array<double>, single boolean, first_times array<double>")
VISIT = "block long, for_id array<long>, for_lat array<double>, for_lon array<double>, for_time array<double>"
FOUND = "for_id long, id long, distance_m double, time double, value double"


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points of the unit sphere, one row each."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angle between each row of ``a`` and each row of ``b``, exact for close points too."""
    squares = sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(3))
    return 2 * np.arcsin(np.minimum(1.0, np.sqrt(squares) / 2))


def angles_to_boxes(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The least angle that each of ``points`` can have to a point of the sphere in each box (its lows, then its highs)."""
    outside = (np.maximum(0, np.maximum(boxes[None, :, i] - points[:, i, None], points[:, i, None] - boxes[None, :, i + 3]))
               for i in range(3))
    return 2 * np.arcsin(np.minimum(1.0, np.sqrt(sum(x ** 2 for x in outside)) / 2))


def place_on_curve(lat: str, lon: str, bits: int = 24) -> F.Column:
    """Place on a curve that keeps neighbours close: the bits of both coordinates in turn."""
    steps = 2 ** bits - 1
    x = F.floor((F.col(lon) + 180) / 360 * steps)
    y = F.floor((F.col(lat) + 90) / 180 * steps)
    bit = lambda v, i, to: F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1)), to)
    return reduce(lambda a, b: a.bitwiseOR(b), [bit(v, i, 2 * i + k) for i in range(bits) for k, v in enumerate((x, y))])


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        while held.num_rows >= size:
            yield held.slice(0, size)
            held = held.slice(size)
    if held is not None and held.num_rows:
        yield held


def _blocks(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, rows in enumerate(_chunks(batches, size)):
            column = {name: rows[name].to_numpy() for name in ("id", "lat", "lon", "time", "value", "offered")}
            points = on_sphere(column["lat"], column["lon"])
            centre = points.mean(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-9)
            times = np.sort(column["time"][column["offered"]])[:k]
            yield pa.RecordBatch.from_pydict({
                "block": [first + i], **{name: [rows[name].combine_chunks().to_pylist()] for name in column},
                "centre": [centre.tolist()], "reach": [float(angles(points, centre[None]).max())],
                "box": [[*points.min(axis=0).tolist(), *points.max(axis=0).tolist()]],
                "single": [bool(np.ptp(column["lat"]) == 0 and np.ptp(column["lon"]) == 0)],
                "first_times": [times.tolist() + [float("inf")] * (k - len(times))],
            }, schema=_schema(BLOCK))
    return run


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = (field.split() for field in ddl.split(", "))
    return pa.schema([(name, pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind])
                      for name, kind in fields])


def _visits(summary, k: int):
    """For each block of points, the blocks that may hold their answers, with the points that ask."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, centres, reach, boxes, first_times, until = summary.value
        for batch in batches:
            for row in range(batch.num_rows):
                id_, lat, lon, time, offered = (batch[name][row].values.to_numpy(zero_copy_only=False)
                                                for name in ("id", "lat", "lon", "time", "offered"))
                points, asking, asked = on_sphere(lat, lon), [], []
                at_once = max(1, CELLS_AT_ONCE // max(len(blocks), len(id_)))
                for start in range(0, len(id_), at_once):
                    when = time[start:start + at_once, None]
                    away = angles(points[start:start + at_once], centres)
                    earlier = sum((first_times[None, :, i] < when).astype(np.int64) for i in range(k))
                    order = np.argsort(away + reach, axis=1)
                    enough = np.cumsum(np.take_along_axis(earlier, order, 1), axis=1) >= k
                    at = np.take_along_axis(order, enough.argmax(axis=1)[:, None], 1)
                    limit = np.where(enough[:, -1:], np.take_along_axis(away + reach, at, 1), np.inf)
                    if offered.sum() >= k:
                        beside = angles(points[start:start + at_once], points[offered])
                        beside[time[None, offered] >= when] = np.inf
                        limit = np.minimum(limit, np.partition(beside, k - 1, axis=1)[:, k - 1:k])
                    least = np.maximum(away - reach, angles_to_boxes(points[start:start + at_once], boxes))
                    q, b = np.nonzero((least <= limit + SLACK) & (earlier > 0) & (when <= until))
                    asking.append(q + start)
                    asked.append(b)
                q, b = np.concatenate(asking), np.concatenate(asked)
                order = np.argsort(b, kind="stable")
                q, (targets, starts) = q[order], np.unique(b[order], return_index=True)
                offsets = pa.array(np.append(starts, len(q)), pa.int32())
                if len(targets):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(blocks[targets])] + [pa.ListArray.from_arrays(offsets, pa.array(x[q]))
                                                       for x in (id_, lat, lon, time)], schema=_schema(VISIT))
    return run


def _best(k: int):
    """The k best of one block for each point that asks it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch[name][row].values.to_numpy(zero_copy_only=False)
                offered = get("offered")
                # In the order that settles ties, so that a stable sort by distance is enough.
                order = np.lexsort((get("id"), -get("time")))
                order = order[offered[order]]
                id_, time, value = (get(name)[order] for name in ("id", "time", "value"))
                points = on_sphere(get("lat")[order], get("lon")[order])
                for_id, for_time, asking = get("for_id"), get("for_time"), on_sphere(get("for_lat"), get("for_lon"))
                at_once = max(1, CELLS_AT_ONCE // len(id_))
                for start in range(0, len(for_id), at_once):
                    metres = np.round(angles(asking[start:start + at_once], points) * RADIUS_M, 2)
                    metres[time[None, :] >= for_time[start:start + at_once, None]] = np.inf
                    best = np.argsort(metres, axis=1, kind="stable")[:, :k]
                    metres = np.take_along_axis(metres, best, 1)
                    q, place = np.nonzero(np.isfinite(metres))
                    hit = best[q, place]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (for_id[start + q], id_[hit], metres[q, place], time[hit], value[hit])],
                        schema=_schema(FOUND))
    return run


def nearest_earlier(points: DataFrame, k: int = 5) -> DataFrame:
    """For each point the ``k`` nearest ones of an earlier time: for_id, rank, id, distance_m, value.

    ``points`` holds id, lat, lon (finite degrees), time (finite), value, one row per id.
    Points whose value is null look for others but are not found themselves. Distances are
    great-circle metres rounded to 2 decimals; ties go to the later time, then the smaller
    id. Points with fewer than ``k`` earlier ones get those there are.

    Blocks hold the square root of the number of points, so that their summaries, which every
    task reads, number no more than that. In a place that fills several blocks, a later block
    with ``k`` usable points leaves nothing to find in those before it.
    """
    spark = points.sparkSession
    n = points.count()
    size = max(SMALLEST_BLOCK, int(n ** 0.5))
    order = ["_place", "lat", "lon", "time", "_last"]
    rows = (points.select(F.col("id").cast("long"), *[F.col(c).cast("double") for c in ("lat", "lon", "time", "value")],
                          F.col("value").isNotNull().alias("offered"))
            .withColumns({"_place": place_on_curve("lat", "lon"), "_last": -F.col("id")})
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("_place", "_last"))
    stored = scratch_dir(spark, "blocks")
    rows.mapInArrow(_blocks(size, k), BLOCK).write.parquet(stored)
    blocks = spark.read.schema(BLOCK).parquet(stored)

    heads = blocks.select("block", "centre", "reach", "box", "single", "first_times", F.col("lat")[0], F.col("lon")[0]).orderBy("block").collect()
    until = [b.first_times[-1] if a.single and b.single and a[6:] == b[6:] else np.inf for a, b in zip(heads, heads[1:])]
    summary = spark.sparkContext.broadcast((
        np.array([h.block for h in heads], np.int64), np.array([h.centre for h in heads]).reshape(-1, 3),
        np.array([h.reach for h in heads]), np.array([h.box for h in heads]).reshape(-1, 6), np.array([h.first_times for h in heads]).reshape(-1, k),
        np.array([*until, np.inf][:len(heads)])))

    visits = blocks.select("id", "lat", "lon", "time", "offered").mapInArrow(_visits(summary, k), VISIT)
    usable = blocks.where(F.exists("offered", lambda x: x)).select("block", "id", "lat", "lon", "time", "value", "offered")
    # Both sides grow with the points, and their stored size says little of it: neither may be broadcast.
    found = visits.join(usable.hint("merge"), "block").mapInArrow(_best(k), FOUND)
    best = Window.partitionBy("for_id").orderBy("distance_m", F.col("time").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("for_id", "rank", "id", "distance_m", "value"))
