"""Stream transformations and stateful operators.

The transforms are plain DataFrame code and also run on static DataFrames, so
a stream's final state can be checked against the same logic in batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkworks.functions import json as J
from sparkworks.functions.scalar import utc_day
from sparkworks.operators.changes import ENVELOPE_COLUMNS, with_event_fields
from sparkworks.operators.ordered import prefix_aggregate
from sparkworks.operators.validation import split_rejects
from sparkworks.streaming.store import KeyedStore


def status_counts(parsed: DataFrame) -> DataFrame:
    """Running count of log lines per HTTP status; a null status is a group."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def window_counts(parsed: DataFrame, time_col: str = "ts", size: str = "30 seconds", slide: str = "10 seconds",
                  key: str = "endpoint", watermark: str | None = None) -> DataFrame:
    """Rows per sliding window and key; a row counts in every window containing its time.

    With ``watermark``, state of windows ending before the watermark is dropped
    and rows arriving for them are ignored.
    """
    rows = parsed.filter(F.col(time_col).isNotNull())
    if watermark:
        rows = rows.withWatermark(time_col, watermark)
    counts = rows.groupBy(F.window(time_col, size, slide).alias("_w"), key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), key, "n")


def window_order() -> list:
    """Result order of the windowed counts: n descending, then window start, then endpoint."""
    return [F.col("n").desc(), F.col("window_start").asc(), F.col("endpoint").asc()]


def late_row_window_counts(parsed: DataFrame, delay_seconds: int, size: str = "30 seconds",
                           slide: str = "10 seconds", key: str = "endpoint") -> DataFrame:
    """Batch replay of a watermarked window count where files arrive one per trigger.

    Files are ordered by (landed_at, source_file). Before file f the watermark
    is the greatest event time of the earlier files minus the delay; a row of f
    counts in a window only when that window ends after it. The per-file
    watermark is a skew-safe running max over the small per-file table.
    """
    rows = parsed.filter(F.col("ts").isNotNull())
    per_file = parsed.groupBy("source_file").agg(F.min("landed_at").alias("_landed"), F.max("ts").alias("_max_ts"))
    marks = prefix_aggregate(per_file, [], ["_landed", "source_file"], "_max_ts", "max", "_seen", inclusive=False)
    marks = marks.select("source_file", (F.col("_seen") - F.expr(f"make_dt_interval(0, 0, 0, {int(delay_seconds)})"))
                         .alias("_wm"))
    tagged = rows.join(marks, "source_file").select(
        key, F.window("ts", size, slide).alias("_w"), "_wm")
    kept = tagged.filter(F.col("_wm").isNull() | (F.col("_w.end") > F.col("_wm")))
    counts = kept.groupBy("_w", key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), key, "n")


def flag_counts(events: DataFrame) -> DataFrame:
    """Running count per label with its one-entry JSON update, e.g. {"bot":3}."""
    counts = events.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("label", "n", J.single_entry_json(F.col("label"), F.col("n")).alias("update"))


def call_means(messages: DataFrame) -> DataFrame:
    """Count and exact sum per call of de-duplicated, non-null numbers."""
    rows = messages.filter(F.col("number").isNotNull()).dropDuplicates(["call_id", "seq"])
    return rows.groupBy("call_id").agg(F.count("number").alias("n"),
                                       F.sum(F.col("number").cast("decimal(38,0)")).alias("total"))


def greet_replies(messages: DataFrame) -> DataFrame:
    """Reply per Greet / GreetEveryone message: 'Hello NAME' and 'Hello NAME!\\n'."""
    rows = messages.filter(F.col("method").isin("Greet", "GreetEveryone")).dropDuplicates(["call_id", "seq"])
    name = F.coalesce(F.col("first_name"), F.lit(""))
    reply = F.when(F.col("method") == "Greet", F.concat(F.lit("Hello "), name)).otherwise(
        F.concat(F.lit("Hello "), name, F.lit("!\n")))
    return rows.select("call_id", "seq", reply.alias("reply"))


def domain_windows(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """Events and bot events per domain in tumbling event-time windows."""
    timed = events.filter(F.col("event_time").isNotNull())
    counts = timed.groupBy(F.window("event_time", size).alias("_w"), "domain").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("label") == "bot", 1)).alias("bot_events"))
    return counts.select(F.col("_w.start").alias("window_start"), "domain", "events", "bot_events")


# The state function is shipped by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_HIGHS_SCHEMA = "call_id long, seq long, number long"
RECORD_HIGHS_STATE = "best long"


def record_highs_state(floor: int | None = 0):
    """``applyInPandasWithState`` function: per call, keep the greatest number seen
    as the only state and emit each message beating it (and ``floor``) in
    arrival order (received_at, then seq) within the micro-batch."""
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows[rows["number"].notna()].sort_values(["received_at", "seq"], kind="stable")
        best = state.get[0] if state.exists else None
        numbers = rows["number"].to_numpy(dtype=np.int64)
        before = np.maximum.accumulate(np.concatenate(([np.iinfo(np.int64).min], numbers)))[:-1]
        if best is not None:
            before = np.maximum(before, best)
        beats = numbers > before
        if best is None and len(numbers):
            beats[0] = True
        if floor is not None:
            beats &= numbers > floor
        if len(numbers):
            top = int(numbers.max())
            state.update((top if best is None else max(best, top),))
        out = rows.loc[beats, ["call_id", "seq", "number"]]
        yield out.astype({"call_id": "int64", "seq": "int64", "number": "int64"})
    return step


def stream_record_highs(messages: DataFrame, floor: int | None = 0) -> DataFrame:
    """Running-maximum replies of Maximum calls with one number of state per call."""
    # A null among the numbers would turn them into doubles in pandas.
    rows = messages.filter((F.col("method") == "Maximum") & F.col("number").isNotNull()).select("call_id", "seq", "number", "received_at")
    return rows.groupBy("call_id").applyInPandasWithState(
        record_highs_state(floor), RECORD_HIGHS_SCHEMA, RECORD_HIGHS_STATE, "append",
        GroupStateTimeout.NoTimeout)


INDEX_SCHEMA = "doc_id string, value string, timestamp timestamp, partition int, offset long"
ENVELOPE_ORDER = ["timestamp", "partition", "offset"]


def change_index(spark: SparkSession, out: str) -> KeyedStore:
    """The index of change events: per meta.id the document of its latest envelope."""
    return KeyedStore(spark, f"{out}/index", INDEX_SCHEMA, "doc_id", ENVELOPE_ORDER)


def upsert_batch(out: str, index: KeyedStore, compact_every: int | None = None):
    """``foreachBatch`` writer of the change index.

    Rejects go to ``rejects/batch_id=<id>`` with their reason, valid events to the
    index, which is compacted after every ``compact_every`` batches. A replayed batch
    overwrites its own folders, and a failed write raises, so the batch is not committed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = with_event_fields(batch).persist()
        try:
            valid, rejects = split_rejects(fields)
            rejects.select(*ENVELOPE_COLUMNS, "reason").write.mode("overwrite").parquet(
                f"{out}/rejects/batch_id={batch_id}")
            index.add(valid.select(F.col("meta_id").alias("doc_id"), "value", *ENVELOPE_ORDER), batch_id)
        finally:
            fields.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            index.compact()
    return write


EVENT_SCHEMA = ("meta_id string, timestamp timestamp, partition int, offset long, event_time timestamp, "
                "label string, domain string, editor string, type string, net_length long")


def first_events(spark: SparkSession, out: str) -> KeyedStore:
    """Change events, each as its first envelope gives it, whichever copy arrives first."""
    return KeyedStore(spark, out, EVENT_SCHEMA, "meta_id", ENVELOPE_ORDER, earliest=True)


def collect_events(events: KeyedStore, compact_every: int = 50):
    """``foreachBatch`` writer that adds the valid events of a batch of envelopes."""
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = with_event_fields(
            batch, type=lambda v: J.string_at(v, "$.type"),
            net_length=lambda v: J.integer_at(v, "$.length.new") - J.integer_at(v, "$.length.old"))
        valid = fields.where("reason IS NULL")
        events.add(valid.select(*events.columns), batch_id)
        if (batch_id + 1) % compact_every == 0:
            events.compact()
    return write


def top_editors(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most edits and new pages per UTC day, bots left out."""
    edits = events.where("event_time IS NOT NULL AND label <> 'bot' AND type IN ('edit', 'new') AND editor IS NOT NULL")
    counts = edits.groupBy(utc_day(F.col("event_time")).alias("day"), F.col("editor").alias("user")).agg(
        F.count(F.lit(1)).alias("edits"), F.coalesce(F.sum("net_length"), F.lit(0)).alias("net_length"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.col("edits").desc(), "user"))
    return counts.withColumn("rank", place).where(F.col("rank") <= k).select("day", "rank", "user", "edits", "net_length")
