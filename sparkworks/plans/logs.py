"""Batch jobs over web access logs: parsing, hourly traffic, top hosts and endpoints,
and sketches for distinct hosts and response-size quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.logs import parse_access_log as parse_lines, referer
from sparkworks.functions.scalar import utc_day, utc_hour
from sparkworks.operators.relational import top_k
from sparkworks.operators.sessions import sessions
from sparkworks.session import scratch_dir
from sparkworks.sources.files import sink_partitioned
from sparkworks.sources.tables import read_table

# The access-log lines parsed into typed fields (used by the statements below).
PARSED_ACCESS_LOG_SQL = r"""
WITH m AS (
  SELECT value, source_file, landed_at,
         regexp_matches(value, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "([^"]*)" (\d{3}) (\d+|-)( .*)?$') AS ok,
         regexp_extract(value, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "([^"]*)" (\d{3}) (\d+|-)( .*)?$',
                        ['host', 'ident', 'usr', 'time', 'request', 'status', 'size']) AS g
  FROM access_log
), p AS (
  SELECT value, source_file, landed_at, ok, g, string_split(g.request, ' ') AS tokens FROM m
)
SELECT value, source_file, landed_at,
       CASE WHEN ok THEN g.host END AS host,
       CASE WHEN ok THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
       CASE WHEN ok AND len(tokens) >= 2 THEN tokens[1] END AS method,
       CASE WHEN ok AND len(tokens) >= 2 THEN tokens[2] END AS endpoint,
       CASE WHEN ok AND len(tokens) >= 3 THEN tokens[3] END AS protocol,
       CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN ok AND g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS content_size
FROM p
"""

# Every access-log line with its parsed fields.
PARSE_ACCESS_LOG_SQL = f"""
SELECT value, host, ts, method, endpoint, protocol, status, content_size FROM ({PARSED_ACCESS_LOG_SQL})
"""

# Requests, bytes and server errors per UTC hour and endpoint.
HOURLY_ENDPOINT_TRAFFIC_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LOG_SQL})
SELECT date_trunc('hour', ts) AS hour, endpoint, count(*) AS requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM parsed WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

# The ten hosts with the most bytes served, ties by requests then host.
TOP_HOSTS_BY_BYTES_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LOG_SQL}),
per_host AS (
  SELECT host, CAST(sum(coalesce(content_size, 0)) AS BIGINT) AS bytes, count(*) AS requests
  FROM parsed WHERE host IS NOT NULL GROUP BY host
)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, requests DESC, host) AS INTEGER) AS rank,
       host, bytes, requests
FROM per_host ORDER BY bytes DESC, requests DESC, host LIMIT 10
"""

# The twenty most requested endpoints with their counts.
TOP_ENDPOINTS_APPROX_SQL = f"""
WITH parsed AS ({PARSED_ACCESS_LOG_SQL})
SELECT endpoint, count(*) AS estimate
FROM parsed WHERE endpoint IS NOT NULL
GROUP BY endpoint ORDER BY estimate DESC, endpoint LIMIT 20
"""

# Visits per host: a request more than 30 minutes after the host's previous one starts a new session.
HOST_SESSIONS_SQL = f"""
WITH parsed AS (SELECT * FROM ({PARSED_ACCESS_LOG_SQL}) WHERE host IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
           FROM parsed),
numbered AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY ts) AS session FROM marked),
spans AS (SELECT *, min(ts) OVER (PARTITION BY host, session) AS first_ts,
                 max(ts) OVER (PARTITION BY host, session) AS last_ts FROM numbered)
SELECT host, first_ts AS session_start, last_ts AS session_end, count(*) AS requests,
       CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes,
       min(endpoint) FILTER (WHERE ts = first_ts) AS entry_endpoint,
       min(endpoint) FILTER (WHERE ts = last_ts) AS exit_endpoint
FROM spans GROUP BY host, session, first_ts, last_ts
"""

# Endpoints that only miss since their last success, with the visitors and the page that sends most of them.
BROKEN_LINKS_SQL = rf"""
WITH parsed AS (
  SELECT *, nullif(nullif(regexp_extract(value, '^\S+ \S+ \S+ \[[^\]]*\] "[^"]*" \d{{3}} (?:\d+|-) "([^"]*)"', 1), ''), '-') AS referer
  FROM ({PARSED_ACCESS_LOG_SQL}) WHERE ts IS NOT NULL AND endpoint IS NOT NULL
), ok AS (SELECT endpoint, max(ts) AS last_ok FROM parsed WHERE status BETWEEN 200 AND 399 GROUP BY endpoint),
missed AS (SELECT p.*, last_ok FROM parsed p LEFT JOIN ok USING (endpoint)
           WHERE status IN (404, 410) AND (last_ok IS NULL OR ts > last_ok)),
sent AS (SELECT endpoint, referer, row_number() OVER (PARTITION BY endpoint ORDER BY count(*) DESC, referer) AS place
         FROM missed WHERE referer IS NOT NULL GROUP BY endpoint, referer)
SELECT m.endpoint, any_value(last_ok) AS last_ok, min(ts) AS broken_since, count(*) AS misses,
       count(DISTINCT host) AS hosts, any_value(s.referer) AS top_referer
FROM missed m LEFT JOIN sent s ON s.endpoint = m.endpoint AND place = 1 GROUP BY m.endpoint
"""


def parsed_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access_log table with its parsed fields."""
    return parse_lines(read_table(spark, base_dir, "access_log", ["value"], spread=True))


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log line: value and its host, UTC time, request parts, status and size."""
    return parsed_access_log(spark, base_dir).select(
        "value", "host", "ts", "method", "endpoint", "protocol", "status", "content_size")


def hourly_endpoint_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, bytes served and 5xx errors per UTC hour and endpoint."""
    logs = parsed_access_log(spark, base_dir).filter(F.col("ts").isNotNull())
    return (logs.groupBy(utc_hour(F.col("ts")).alias("hour"), "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("content_size"), F.lit(0)).cast("long").alias("bytes"),
                 F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors")))


def top_hosts_by_bytes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most bytes; ties by more requests, then host."""
    logs = parsed_access_log(spark, base_dir).filter(F.col("host").isNotNull())
    per_host = logs.groupBy("host").agg(
        F.sum(F.coalesce(F.col("content_size"), F.lit(0))).cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("requests"))
    ranked = top_k(per_host, [F.col("bytes").desc(), F.col("requests").desc(), F.col("host").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "host", "bytes", "requests")


def host_sessions(spark: SparkSession, base_dir: str, gap_seconds: float = 1800) -> DataFrame:
    """Visits per client host: its requests split wherever it paused for more than
    ``gap_seconds``, with their number, bytes served, entry and exit page."""
    logs = parsed_access_log(spark, base_dir).filter(F.col("ts").isNotNull() & F.col("host").isNotNull())
    visits = sessions(logs, "host", "ts", gap_seconds, amount="content_size", label="endpoint")
    return visits.select("host", "session_start", "session_end", F.col("events").alias("requests"),
                         F.coalesce("amount", F.lit(0)).cast("long").alias("bytes"),
                         F.col("first_label").alias("entry_endpoint"), F.col("last_label").alias("exit_endpoint"))


def broken_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoints not found (404 or 410) since their last success (200 to 399), or ever:
    since when, how often, by how many hosts, and the page that sends most of them.

    The lines are parsed once and reduced, inside each task, to one row per endpoint for
    its successes and one per distinct miss.
    """
    logs = parsed_access_log(spark, base_dir).filter(F.col("ts").isNotNull() & F.col("endpoint").isNotNull())
    missed = F.col("status").isin(404, 410)
    if_missed = {"host": F.col("host"), "referer": referer(F.col("value")), "missed_at": F.col("ts")}
    stored = scratch_dir(spark, "link_events")
    (logs.filter(missed | F.col("status").between(200, 399))
     .groupBy("endpoint", *[F.when(missed, c).alias(name) for name, c in if_missed.items()])
     .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last")).write.parquet(stored))
    events = spark.read.parquet(stored)
    working = events.filter(F.col("missed_at").isNull()).select("endpoint", F.col("last").alias("last_ok"))
    misses = (events.filter(F.col("missed_at").isNotNull()).join(working, "endpoint", "left")
              .filter(F.col("last_ok").isNull() | (F.col("missed_at") > F.col("last_ok"))))
    senders = (misses.filter(F.col("referer").isNotNull()).groupBy("endpoint", "referer").agg(F.sum("n").alias("n"))
               .groupBy("endpoint").agg(F.min_by("referer", F.struct(-F.col("n"), "referer")).alias("top_referer")))
    return (misses.groupBy("endpoint").agg(
        F.max("last_ok").alias("last_ok"), F.min("missed_at").alias("broken_since"), F.sum("n").alias("misses"),
        F.count_distinct("host").alias("hosts")).join(senders, "endpoint", "left"))


def top_endpoints_approx(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested endpoints with their counts.

    The counts are exact: a grouped count with map-side partial aggregation keeps
    the shuffle to one row per endpoint per task, well inside the allowed error.
    """
    logs = parsed_access_log(spark, base_dir).filter(F.col("endpoint").isNotNull())
    counts = logs.groupBy("endpoint").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.col("estimate").desc(), F.col("endpoint").asc()).limit(k)


def distinct_hosts_per_day_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct client hosts per UTC day from a mergeable HyperLogLog sketch.

    The sketch keeps an exact list of hashes while a day has few hosts, and its
    relative error is about 1.04 / sqrt(2^lg_k) (0.8% at 14) beyond that.
    """
    logs = parsed_access_log(spark, base_dir).filter(F.col("ts").isNotNull() & F.col("host").isNotNull())
    return (logs.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).alias("hosts_estimate")))


def content_size_quantiles_approx(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per UTC day.

    ``percentile_approx`` returns values present in the data; its rank error is
    at most n / accuracy.
    """
    logs = parsed_access_log(spark, base_dir).filter(
        F.col("ts").isNotNull() & F.col("content_size").isNotNull())
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    return (logs.groupBy(utc_day(F.col("ts")).alias("day")).agg(q.alias("_q"))
            .select("day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def access_log_partitioned_sink(spark: SparkSession, base_dir: str, n: int = 3, key: str | None = "host",
                                target: str | None = None) -> DataFrame:
    """Write the log lines into ``n`` buckets: all lines of a host together (by
    default the parsed host; null hosts share a bucket), or spread evenly when
    ``key`` is None. Returns each line with the bucket it was written to."""
    out = target or scratch_dir(spark, "access_log_buckets")
    lines = read_table(spark, base_dir, "access_log").select("value")
    if key is not None:
        parsed = parse_lines(lines).select("value", key)
        sink_partitioned(parsed, out, n, key=F.col(key))
    else:
        sink_partitioned(lines, out, n)
    return spark.read.schema("value string, bucket int").parquet(out).select("value", "bucket")
