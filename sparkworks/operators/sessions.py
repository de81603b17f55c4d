"""Sessions of timestamped events: runs of one key without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time_col: str, gap_seconds: float, amount: str, label: str) -> DataFrame:
    """One row per session of ``key``: key, session_start, session_end, events,
    amount (sum of ``amount``), first_label and last_label.

    An event at most ``gap_seconds`` after the key's previous one belongs to the
    same session. Events sharing the first (last) instant give the smallest
    non-null ``label`` among them. Rows need a non-null key and time.

    Events of one key that fall in the same stretch of ``gap_seconds`` always
    share a session, so an ordinary aggregate, combined inside each task, first
    reduces them to one row per stretch. Only these rows, whose number for a key
    is bounded by the time it covers and not by its traffic, are put in order.
    """
    micros = max(round(gap_seconds * 1_000_000), 0)
    at = F.unix_micros(time_col)
    stretch = at - F.pmod(at, F.lit(micros)) if micros else at
    unlabelled = F.col(label).isNull()
    per_stretch = events.groupBy(key, stretch.alias("_stretch")).agg(
        F.min(F.struct(at.alias("at"), unlabelled.alias("none"), F.col(label).alias("label"))).alias("_first"),
        F.min(F.struct((-at).alias("back"), unlabelled.alias("none"), F.col(label).alias("label"))).alias("_last"),
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_sum"))
    in_order = Window.partitionBy(key).orderBy("_stretch")
    previous_end = F.lag(-F.col("_last.back")).over(in_order)
    starts = F.coalesce(F.col("_first.at") - previous_end > micros, F.lit(True))
    numbered = (per_stretch.withColumn("_starts", starts.cast("long"))
                .withColumn("_session", F.sum("_starts").over(in_order)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("_first"), F.min("_last").alias("_last"),
        F.sum("_n").alias("events"), F.sum("_sum").alias("amount"),
    ).select(key, F.timestamp_micros("_first.at").alias("session_start"),
             F.timestamp_micros(-F.col("_last.back")).alias("session_end"), "events", "amount",
             F.col("_first.label").alias("first_label"), F.col("_last.label").alias("last_label"))
