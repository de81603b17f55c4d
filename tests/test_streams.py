import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from sparkworks.plans import streams
from sparkworks.streaming.runner import file_stream, snapshot_sink

from .sqlcheck import assert_same, duck

JOBS = [
    (streams.status_counts, streams.STATUS_COUNTS_SQL, "access_log"),
    (streams.endpoint_window_counts, streams.ENDPOINT_WINDOW_COUNTS_SQL, "access_log"),
    (streams.call_record_highs_stream, streams.CALL_RECORD_HIGHS_STREAM_SQL, "rpc_messages"),
    (streams.call_averages_stream, streams.CALL_AVERAGES_STREAM_SQL, "rpc_messages"),
    (streams.greet_replies, streams.GREET_REPLIES_SQL, "rpc_messages"),
    (streams.change_relay, streams.CHANGE_RELAY_SQL, "change_envelopes"),
    (streams.bot_counts, streams.BOT_COUNTS_SQL, "change_envelopes"),
    (streams.change_index_upsert, streams.CHANGE_INDEX_UPSERT_SQL, "change_envelopes"),
    (streams.change_index_compaction, streams.CHANGE_INDEX_UPSERT_SQL, "change_envelopes"),
    (streams.daily_top_editors, streams.DAILY_TOP_EDITORS_SQL, "change_envelopes"),
    (streams.change_archive, streams.CHANGE_ARCHIVE_SQL, "change_envelopes"),
    (streams.domain_edit_windows, streams.DOMAIN_EDIT_WINDOWS_SQL, "change_envelopes"),
]


def test_stream_jobs_match_sql(spark, base):
    con = duck(base)
    for job, sql, _ in JOBS:
        assert_same(job(spark, base), con, sql)
    assert_same(streams.endpoint_window_counts_late_rows(spark, base), con,
                streams.ENDPOINT_WINDOW_COUNTS_LATE_ROWS_SQL)


def test_sorted_windows_and_ingest_time(spark, small):
    rows = streams.endpoint_window_counts(spark, small).collect()
    keys = [(-r.n, r.window_start, r.endpoint) for r in rows]
    assert keys == sorted(keys)
    ingest = streams.endpoint_window_counts_ingest_time(spark, small).collect()
    assert ingest and all(r.window_end > r.window_start for r in ingest)


def _split(spark, src, name, parts, order_col=None):
    """Write one table as ``parts`` files landing one after another (ascending mtime)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(folder, f"{name}.parquet")
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    if order_col:
        df = df.repartitionByRange(parts, *order_col).sortWithinPartitions(*order_col)
    else:
        df = df.repartition(parts)
    df.write.parquet(table)
    files = sorted(f for f in os.listdir(table) if f.endswith(".parquet"))
    now = time.time() - 1000
    for i, f in enumerate(files):
        os.utime(os.path.join(table, f), (now + i, now + i))
    return folder, table, files


@pytest.mark.parametrize("job,sql,table", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_survives_restart_and_any_trigger_grouping(spark, odd, job, sql, table):
    order = ["received_at", "seq"] if table == "rpc_messages" else None
    folder, path, files = _split(spark, odd, table, 4, order)
    # First run sees half of the files, one per trigger; the rest land before the restart.
    later = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files[2:]:
        shutil.move(os.path.join(path, f), os.path.join(later, f))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job(spark, folder, work_dir=work, max_files_per_trigger=1)
    for i, f in enumerate(files[2:]):
        shutil.move(os.path.join(later, f), os.path.join(path, f))
        os.utime(os.path.join(path, f), (time.time() + i, time.time() + i))
    resumed = job(spark, folder, work_dir=work, max_files_per_trigger=1)
    assert_same(resumed, duck(odd), sql)


def test_watermarked_stream_and_batch_replay(spark, small):
    """Files land one per trigger in (landed_at, source_file) order.

    The batch replay drops a row when its window ends at or before the
    greatest event time of the earlier files minus the delay. Spark's stream
    evicts state on that watermark but judges late rows against the previous
    trigger's watermark, i.e. the greatest time of the files before the
    previous one; both are checked against SQL.
    """
    src = spark.read.parquet(os.path.join(small, "access_log.parquet"))
    files = [r.source_file for r in src.groupBy("source_file").agg(F.min("landed_at").alias("l"))
             .orderBy("l", "source_file").limit(40).collect()]
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    now = time.time() - 10000
    picked = src.filter(F.col("source_file").isin(files))
    subset = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    picked.write.mode("overwrite").parquet(os.path.join(subset, "access_log.parquet"))
    for i, name in enumerate(files):
        target = os.path.join(landing, f"f{i:05d}")
        picked.filter(F.col("source_file") == name).select("value").coalesce(1).write.text(target)
        for part in os.listdir(target):
            if part.startswith("part-"):
                dest = os.path.join(landing, f"{i:05d}.txt")
                shutil.move(os.path.join(target, part), dest)
                os.utime(dest, (now + i, now + i))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = file_stream(spark, landing, "value string", fmt="text", glob="*.txt", max_files_per_trigger=1)
    streams.stream_window_counts_late_rows(stream, f"{out}/out", f"{out}/ck", delay="2 minutes")
    got = streams.read_window_updates(spark, f"{out}/out")

    con = duck(subset)
    replay_sql = streams.ENDPOINT_WINDOW_COUNTS_LATE_ROWS_SQL.replace("INTERVAL 600 SECOND", "INTERVAL 120 SECOND")
    assert_same(spark.read.parquet(os.path.join(subset, "access_log.parquet")).transform(
        lambda _: streams.endpoint_window_counts_late_rows(spark, subset, delay_seconds=120)), con, replay_sql)
    spark_sql = replay_sql.replace("AND 1 PRECEDING", "AND 2 PRECEDING")
    assert spark_sql != replay_sql
    assert_same(got, con, spark_sql)


def test_topic_envelope_round_trip(spark):
    from sparkworks.streaming.topics import decode_envelope, encode_for_topic
    # Made-up topic records.
    raw = spark.createDataFrame(
        [(None, bytearray(b'{"bot":true}'), "t", 0, 5, None), (bytearray(b"k"), bytearray("é".encode()), "t", 1, 0, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    env = decode_envelope(raw)
    assert [(r.key, r.value) for r in env.collect()] == [(None, '{"bot":true}'), ("k", "é")]
    out = encode_for_topic(env, "value", "key")
    assert out.columns == ["key", "value"] and out.count() == 2


def test_sorted_snapshot_computes_its_batch_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            computed.add(rows.num_rows)
            yield rows

    numbers = spark.range(0, 500, 1, 4)
    sink = snapshot_sink(str(tmp_path / "out"), [F.col("id").desc()])
    sink(numbers.mapInArrow(count, "id long"), 0)
    assert computed.value == 500
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(500))
    sink(numbers.limit(0), 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 0
