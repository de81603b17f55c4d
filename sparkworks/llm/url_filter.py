"""Judging urls by a list of rules, through a cascade of Bloom filters.

A rule names a host, which stands for all its subdomains too, and the start of a path.
A url's keys are the pairs of its host's last labels and its path's first characters,
in the lengths that occur among the rules. A rule fits if it is one of these keys.

One Bloom filter holds the listed keys, but also lets some others pass. As all keys
that the urls have are known, so are the wrong ones among them. A second filter holds
those, a third the listed keys that the second lets pass, and so on until none is left.
The first filter that does not hold a key then decides, and for the urls at hand it is
always right. The filters are a few bytes per rule and travel with the query, so judging
reads the pages once, without a join or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from sparkworks.llm.common import materialize

# Separates host and path within a key.
SEPARATOR = "\n"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> Column:
    """The keys of a url for each (number of labels, length of path) among the rules."""
    return F.array(*[F.concat(F.substring_index(host, ".", -labels), F.lit(SEPARATOR), F.left(path, F.lit(length)))
                     for labels, length in shapes])


class Bloom:
    """Bloom filter as an array of 64-bit words, built and probed by Spark functions."""

    def __init__(self, keys: DataFrame, n: int, false_rate: float, level: int):
        self.probes = max(1, round(-math.log2(false_rate)))
        self.words = max(1, math.ceil(n * self.probes / math.log(2) / 64))
        self.level = level
        bits = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("bit"))
        words = bits.groupBy((F.col("bit") / 64).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
        held = dict(words.collect())  # As many words as the filter has.
        # Spark reads the text once, while it plans the query.
        self.bits = F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(self.words))), ",").cast("array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        first, step = F.xxhash64(F.lit(2 * self.level), key), F.xxhash64(F.lit(2 * self.level + 1), key)
        return [F.pmod(F.xxhash64(first, step, F.lit(i)), F.lit(64 * self.words)) for i in range(self.probes)]

    def holds(self, key: Column) -> Column:
        return reduce(Column.__and__, [
            F.getbit(F.get(self.bits, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1 for bit in self._places(key)])


def cascade(listed: DataFrame, others: DataFrame, n_others: int) -> Callable[[Column], Column]:
    """A test whether a key is listed, right for all keys of ``listed`` and ``others``.

    Both have a string column ``key``; ``others`` may repeat keys and hold listed ones.
    ``n_others`` is about their number: the more there are, the fewer the first filter
    lets pass wrongly, so that the next filters are no larger than the list.
    """
    n = listed.count()
    if n == 0:
        return lambda key: F.lit(False)
    filters = [Bloom(listed, n, min(0.5, n / max(n_others, 1)), 0)]
    inside = listed
    outside = materialize(others.where(filters[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti"), "url-keys")
    while left := outside.count():
        filters.append(Bloom(outside, left, 0.5, len(filters)))
        # The keys that the new filter should not hold but does are up next.
        inside, outside = outside, materialize(inside.where(filters[-1].holds(F.col("key"))), "url-keys")

    def is_listed(key: Column) -> Column:
        answer = F.lit(len(filters) % 2 == 1)
        for i, level in reversed(list(enumerate(filters))):
            answer = F.when(level.holds(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer
    return is_listed


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """The verdict on each page's url: page_id, host, path, rule and verdict.

    ``rules`` are (host, start of the path, 'allow' or 'block'). Of the rules that fit, the
    longest decides, then the one with the longer host; of the same rule given twice,
    'block' does. Without a fitting rule, ``rule`` is null and the verdict is ``otherwise``.

    A null url, or one without ``://``, has an empty host and path. Repeated rows are
    judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.coalesce("url", F.lit("")))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    verdicts = {}
    for rule_host, start, verdict in rules:
        key = (rule_host.lower(), start)
        verdicts[key] = "block" if "block" in (verdict, verdicts.get(key)) else "allow"
    if not verdicts:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    shapes = sorted({(h.count(".") + 1, len(p)) for h, p in verdicts})
    keys = _keys(F.col("host"), F.col("path"), shapes)
    seen = urls.select(F.explode(keys).alias("key"))
    most = pages.count() * len(shapes)
    tests = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(f"{h}{SEPARATOR}{p}",) for (h, p), v in verdicts.items() if v == verdict], "key string")
        tests[verdict] = cascade(listed, seen, most)

    def fitting(verdict: str) -> Column:
        return F.transform(F.filter(keys, tests[verdict]), lambda key: F.struct(
            F.length(key).alias("length"), F.instr(key, SEPARATOR).alias("host_length"), key.alias("key"),
            F.lit(verdict).alias("verdict")))
    best = F.array_max(F.concat(fitting("allow"), fitting("block")))
    return urls.withColumn("_best", best).select(
        "page_id", "host", "path", F.replace(F.col("_best.key"), F.lit(SEPARATOR), F.lit("")).alias("rule"),
        F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
