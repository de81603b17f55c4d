"""Streaming jobs over the landed tables.

Each job reads its table as a file stream, processes everything available
(``availableNow``) with a checkpoint in a fresh scratch folder, and returns the
final state it wrote, read back. Passing ``work_dir`` of an earlier run resumes
that run from its checkpoint instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.logs import parse_access_log
from sparkworks.plans.calls import CALL_AVERAGES_SQL
from sparkworks.plans.changes import CHANGE_EVENTS_SQL, FIRST_EVENTS_SQL
from sparkworks.plans.logs import PARSED_ACCESS_LOG_SQL
from sparkworks.operators.changes import ENVELOPE_COLUMNS, distinct_envelopes, with_event_fields
from sparkworks.session import scratch_dir
from sparkworks.sources.tables import read_table
from sparkworks.streaming import jobs
from sparkworks.streaming.runner import (
    append_files, batch_sink, latest_updates, run, snapshot_sink, stamp_ingest_time, table_stream,
)


# Final count of log lines per status.
STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS n FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY status
"""

# Each parsed line in its three 30-second windows sliding by 10 seconds.
_LOG_WINDOWS_SQL = f"""
SELECT p.*, to_timestamp(CAST(floor(epoch(ts) / 10) AS BIGINT) * 10 - k * 10) AS window_start,
       to_timestamp(CAST(floor(epoch(ts) / 10) AS BIGINT) * 10 - k * 10 + 30) AS window_end
FROM ({PARSED_ACCESS_LOG_SQL}) p, range(3) AS r(k) WHERE ts IS NOT NULL
"""

# Requests per endpoint in 30-second windows sliding by 10 seconds.
ENDPOINT_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_end, endpoint, count(*) AS n FROM ({_LOG_WINDOWS_SQL})
GROUP BY 1, 2, 3 ORDER BY n DESC, window_start, endpoint
"""

# Window counts when files arrive one per trigger with a 10-minute watermark delay.
ENDPOINT_WINDOW_COUNTS_LATE_ROWS_SQL = f"""
WITH files AS (
  SELECT source_file, min(landed_at) AS landed, max(ts) AS max_ts FROM ({PARSED_ACCESS_LOG_SQL}) GROUP BY source_file
), marks AS (
  SELECT source_file, max(max_ts) OVER (ORDER BY landed, source_file
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 600 SECOND AS wm
  FROM files
)
SELECT window_start, window_end, endpoint, count(*) AS n
FROM ({_LOG_WINDOWS_SQL}) w JOIN marks USING (source_file)
WHERE wm IS NULL OR window_end > wm
GROUP BY 1, 2, 3
"""

# Maximum-call replies in arrival order (received_at, then seq), above 0 and every earlier number.
CALL_RECORD_HIGHS_STREAM_SQL = """
WITH t AS (SELECT DISTINCT call_id, seq, number, received_at FROM rpc_messages
           WHERE method = 'Maximum' AND number IS NOT NULL),
b AS (SELECT *, max(number) OVER (PARTITION BY call_id ORDER BY received_at, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t)
SELECT call_id, seq, number FROM b WHERE number > 0 AND (before IS NULL OR number > before)
"""

# The streamed means equal the batch means.
CALL_AVERAGES_STREAM_SQL = CALL_AVERAGES_SQL

# Greeting replies per Greet and GreetEveryone message.
GREET_REPLIES_SQL = """
SELECT call_id, seq,
       CASE WHEN method = 'Greet' THEN 'Hello ' || coalesce(first_name, '')
            ELSE 'Hello ' || coalesce(first_name, '') || '!' || chr(10) END AS reply
FROM (SELECT DISTINCT call_id, seq, method, first_name FROM rpc_messages
      WHERE method IN ('Greet', 'GreetEveryone'))
"""

# Every envelope's value, relayed with a null key.
CHANGE_RELAY_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, value FROM change_envelopes"

# Count per label and its one-entry JSON update.
BOT_COUNTS_SQL = f"""
SELECT label, count(*) AS n, '{{"' || label || '":' || CAST(count(*) AS VARCHAR) || '}}' AS update
FROM ({CHANGE_EVENTS_SQL}) GROUP BY label
"""

# The index: latest valid envelope per meta.id.
CHANGE_INDEX_UPSERT_SQL = f"""
SELECT meta_id_str AS doc_id, value, timestamp, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY meta_id_str ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM ({CHANGE_EVENTS_SQL}) WHERE reason IS NULL) WHERE rn = 1
"""

# Each (topic, partition, offset) once.
CHANGE_ARCHIVE_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM change_envelopes
"""

# Events and bot events per domain and UTC hour of event time.
DOMAIN_EDIT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, domain, count(*) AS events,
       count(*) FILTER (WHERE label = 'bot') AS bot_events
FROM ({FIRST_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

# The ten users with the most edits and new pages per UTC day, bots left out.
DAILY_TOP_EDITORS_SQL = f"""
WITH e AS (
  SELECT CAST(event_time AS DATE) AS day, editor AS "user",
         CASE WHEN json_type(value, '$.length.new') IN ('BIGINT', 'UBIGINT')
                   AND json_type(value, '$.length.old') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(value, '$.length.new') AS BIGINT) - CAST(json_extract(value, '$.length.old') AS BIGINT)
         END AS net
  FROM ({FIRST_EVENTS_SQL})
  WHERE event_time IS NOT NULL AND label <> 'bot' AND editor IS NOT NULL
        AND json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') IN ('edit', 'new')
), c AS (SELECT day, "user", count(*) AS edits, CAST(coalesce(sum(net), 0) AS BIGINT) AS net_length FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY edits DESC, "user") AS INTEGER) AS rank FROM c)
SELECT day, rank, "user", edits, net_length FROM r WHERE rank <= 10
"""


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or scratch_dir(spark, name)


def status_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of log lines per HTTP status over landed log files.

    Complete mode: every trigger rewrites the whole (small) result.
    """
    work = _work(spark, "status_counts", work_dir)
    lines = table_stream(spark, base_dir, "access_log", max_files_per_trigger, spread=True).select("value")
    logs = parse_access_log(lines)
    writer = jobs.status_counts(logs).writeStream.outputMode("complete").foreachBatch(
        snapshot_sink(f"{work}/out"))
    run(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(F.col("status").cast("int"), "n")


def endpoint_window_counts(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                           slide: str = "10 seconds", work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per endpoint in sliding event-time windows, the complete result
    emitted sorted (n descending, window start, endpoint) on every trigger."""
    work = _work(spark, "endpoint_windows", work_dir)
    lines = table_stream(spark, base_dir, "access_log", max_files_per_trigger, spread=True).select("value")
    logs = parse_access_log(lines)
    counts = jobs.window_counts(logs, "ts", size, slide)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        snapshot_sink(f"{work}/out", jobs.window_order()))
    run(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").orderBy(*jobs.window_order())


def endpoint_window_counts_ingest_time(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                                       slide: str = "10 seconds", work_dir: str | None = None) -> DataFrame:
    """Sliding-window endpoint counts keyed on the processing time each line is read."""
    work = _work(spark, "endpoint_windows_ingest", work_dir)
    lines = table_stream(spark, base_dir, "access_log", spread=True).select("value")
    logs = stamp_ingest_time(parse_access_log(lines))
    counts = jobs.window_counts(logs, "ingest_time", size, slide)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        snapshot_sink(f"{work}/out", jobs.window_order()))
    run(writer, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_window_counts_late_rows(stream: DataFrame, out: str, checkpoint: str, delay: str = "10 minutes",
                                   size: str = "30 seconds", slide: str = "10 seconds") -> None:
    """Watermarked window counts over a stream of log lines, in update mode.

    Windows ending before the watermark are closed and their state dropped;
    the sink keeps each trigger's updates and :func:`read_window_updates` gives
    the latest count per window and endpoint.
    """
    logs = parse_access_log(stream)
    counts = jobs.window_counts(logs, "ts", size, slide, watermark=delay)
    run(counts.writeStream.outputMode("update").foreachBatch(batch_sink(out)), checkpoint)


def read_window_updates(spark: SparkSession, out: str) -> DataFrame:
    """Latest count per (window_start, endpoint) written by the watermarked stream."""
    return latest_updates(spark, out, "window_start timestamp, window_end timestamp, endpoint string, n long",
                          ["window_start", "endpoint"]).select("window_start", "window_end", "endpoint", "n")


def endpoint_window_counts_late_rows(spark: SparkSession, base_dir: str, delay_seconds: int = 600,
                                     size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Window counts per endpoint as a watermarked stream reading one landed file
    per trigger, in (landed_at, source_file) order, would leave them.

    Replaying thousands of files one trigger at a time is needlessly slow, so
    the same result is computed in one batch pass from each file's watermark;
    :func:`stream_window_counts_late_rows` is the streaming form.
    """
    logs = parse_access_log(read_table(spark, base_dir, "access_log", ["value", "source_file", "landed_at"],
                                       spread=True))
    return jobs.late_row_window_counts(logs, delay_seconds, size, slide)


def _messages_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, base_dir, "rpc_messages", max_files_per_trigger)


def call_record_highs_stream(spark: SparkSession, base_dir: str, floor: int | None = 0,
                             work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running-maximum replies of Maximum calls in arrival order, one number of state per call."""
    work = _work(spark, "record_highs_stream", work_dir)
    highs = jobs.stream_record_highs(_messages_stream(spark, base_dir, max_files_per_trigger), floor)
    run(append_files(highs, f"{work}/out"), f"{work}/checkpoint")
    return spark.read.schema(jobs.RECORD_HIGHS_SCHEMA).parquet(f"{work}/out")


def call_averages_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean per Average call; retransmissions are dropped across triggers."""
    work = _work(spark, "averages_stream", work_dir)
    msgs = _messages_stream(spark, base_dir, max_files_per_trigger).filter(F.col("method") == "Average")
    means = jobs.call_means(msgs)
    writer = means.writeStream.outputMode("update").foreachBatch(batch_sink(f"{work}/out"))
    run(writer, f"{work}/checkpoint")
    final = latest_updates(spark, f"{work}/out", "call_id long, n long, total decimal(38,0)", ["call_id"])
    return final.select("call_id", "n", (F.col("total").cast("double") / F.col("n")).alias("mean"))


def greet_replies(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reply text per Greet and GreetEveryone message, appended as messages arrive."""
    work = _work(spark, "greet_replies", work_dir)
    replies = jobs.greet_replies(_messages_stream(spark, base_dir, max_files_per_trigger))
    run(append_files(replies, f"{work}/out"), f"{work}/checkpoint")
    return spark.read.schema("call_id long, seq long, reply string").parquet(f"{work}/out")


def _envelope_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, base_dir, "change_envelopes", max_files_per_trigger, spread=True)


def change_relay(spark: SparkSession, base_dir: str, target: str | None = None, work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Forward every change event unchanged, with a null key, to a target folder."""
    work = _work(spark, "change_relay", work_dir)
    out = target or f"{work}/out"
    relayed = _envelope_stream(spark, base_dir, max_files_per_trigger).select(
        F.lit(None).cast("string").alias("key"), "value")
    run(append_files(relayed, out), f"{work}/checkpoint")
    return spark.read.schema("key string, value string").parquet(out)


def bot_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count per label (bot, non-bot, ''), emitted as JSON updates keyed by label."""
    work = _work(spark, "bot_counts", work_dir)
    labelled = with_event_fields(_envelope_stream(spark, base_dir, max_files_per_trigger))
    writer = jobs.flag_counts(labelled).writeStream.outputMode("update").foreachBatch(batch_sink(f"{work}/out"))
    run(writer, f"{work}/checkpoint")
    return latest_updates(spark, f"{work}/out", "label string, n long, update string", ["label"]).select(
        "label", "n", "update")


def change_index_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Index change events by meta.id: redelivery overwrites, rejects are quarantined."""
    work = _work(spark, "change_index", work_dir)
    stream = _envelope_stream(spark, base_dir, max_files_per_trigger)
    index = jobs.change_index(spark, f"{work}/out")
    run(stream.writeStream.foreachBatch(jobs.upsert_batch(f"{work}/out", index)), f"{work}/checkpoint")
    return index.read()


def change_index_compaction(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None, compact_every: int = 2) -> DataFrame:
    """The index of change events with one stored document per id.

    The index is compacted after every ``compact_every`` batches and once more at
    the end; the result is what it then holds in storage.
    """
    work = _work(spark, "compacted_index", work_dir)
    stream = _envelope_stream(spark, base_dir, max_files_per_trigger)
    index = jobs.change_index(spark, f"{work}/out")
    run(stream.writeStream.foreachBatch(jobs.upsert_batch(f"{work}/out", index, compact_every)), f"{work}/checkpoint")
    index.compact()
    return index.stored()


def change_archive(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the topic from the earliest offset, each (topic, partition, offset) once."""
    work = _work(spark, "change_archive", work_dir)
    stream = distinct_envelopes(_envelope_stream(spark, base_dir, max_files_per_trigger)).select(*ENVELOPE_COLUMNS)
    run(append_files(stream, f"{work}/out"), f"{work}/checkpoint")
    schema = "key string, value string, topic string, partition int, offset long, timestamp timestamp"
    return spark.read.schema(schema).parquet(f"{work}/out")


def _collected_events(spark: SparkSession, base_dir: str, work: str, max_files_per_trigger: int | None) -> DataFrame:
    events = jobs.first_events(spark, f"{work}/events")
    stream = _envelope_stream(spark, base_dir, max_files_per_trigger)
    run(stream.writeStream.foreachBatch(jobs.collect_events(events)), f"{work}/checkpoint")
    return events.read()


def domain_edit_windows(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Events and bot events per wiki domain in hourly windows of event time."""
    work = _work(spark, "domain_windows", work_dir)
    return jobs.domain_windows(_collected_events(spark, base_dir, work, max_files_per_trigger))


def daily_top_editors(spark: SparkSession, base_dir: str, k: int = 10, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``k`` most active human editors of each UTC day over the change stream, with
    the text they added or removed. Late events count in their own day."""
    work = _work(spark, "top_editors", work_dir)
    return jobs.top_editors(_collected_events(spark, base_dir, work, max_files_per_trigger), k)
