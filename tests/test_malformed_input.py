"""Texts made up for these tests: nearly valid JSON, and log lines with odd characters."""

import pytest
from pyspark.sql import functions as F

from sparkworks.functions import json as J
from sparkworks.functions.logs import parse_access_log
from sparkworks.streaming.jobs import stream_record_highs


@pytest.mark.parametrize("text,label", [
    ('{"bot":true}', "bot"), (' {"bot":1} ', "bot"), ('{"bot":12345678901234567890}', "bot"), ('{"bot":0}', "non-bot"),
    ('{"bot":1.5}', "non-bot"), ('{"bot":true} trailing', ""), ('{"bot":true}}', ""), ('{"bot":true}] x', ""),
    ('{"bot":true},{"bot":true}', ""), ('{"bot":0,"x":1,"x":2}', "non-bot"), ("[]", ""), ("", ""), (None, "")])
def test_flag_needs_a_whole_object(spark, text, label):
    row = spark.createDataFrame([(text,)], "value string").select(J.flag_label(J.parse(F.col("value"))).alias("l")).first()
    assert (row.l or "") == label


def test_log_lines_with_odd_characters(spark):
    start = 'h - - [01/Mar/2026:00:00:00 +0000] "'
    lines = [start + 'GET /a HTTP/1.1" 200 5 tail\r', start + 'GET /b HTTP/1.1" 200 5 "x\x85y"', start + 'GET /"c" HTTP/1.1" 200 -',
             start + 'GET /d HTTP/1.1" 200 5tail']
    got = [r.endpoint for r in parse_access_log(spark.createDataFrame([(x,) for x in lines], "value string")).collect()]
    assert got == ["/a", "/b", '/"c"', None]


def test_streamed_record_highs_keep_large_numbers(spark, tmp_path):
    big = 2**60
    rows = [(1, 1, big + 1), (1, 2, None), (1, 3, big + 3), (1, 4, big + 2), (1, 5, big + 5)]
    (spark.createDataFrame(rows, "call_id long, seq long, number long")
     .selectExpr("*", "'Maximum' method", "timestamp_seconds(seq) received_at").coalesce(1).write.parquet(f"{tmp_path}/in"))
    stream = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/in").schema).parquet(f"{tmp_path}/in")
    query = (stream_record_highs(stream).writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c")
             .trigger(availableNow=True).start(f"{tmp_path}/out"))
    query.awaitTermination(120)
    assert sorted(r.number for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [big + 1, big + 3, big + 5]
