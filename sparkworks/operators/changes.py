"""Change-event envelopes: validation, labels and one row per distinct event."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.functions import json as J

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def with_event_fields(envelopes: DataFrame, **more: Callable[[Column], Column]) -> DataFrame:
    """Add meta_id, reason (null when valid), label, domain, event_time and editor,
    and what the functions in ``more`` take from the parsed event.

    An envelope is valid when its value is a JSON object whose ``meta.id`` is a
    non-empty string; otherwise the reason is 'malformed_json' (not a JSON
    object) or 'missing_id'. The value is parsed once into a variant.
    """
    v = F.col("_v")
    meta_id = J.string_at(v, "$.meta.id")
    reason = (F.when(~J.is_object(v), F.lit("malformed_json"))
              .when(F.coalesce(meta_id, F.lit("")) == "", F.lit("missing_id")))
    dt = J.string_at(v, "$.meta.dt")
    fields = F.struct(
        F.when(J.is_object(v), meta_id).alias("meta_id"),
        reason.alias("reason"),
        J.flag_label(v).alias("label"),
        J.string_at(v, "$.meta.domain").alias("domain"),
        F.when(dt.endswith("Z"), F.try_to_timestamp(dt, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("event_time"),
        J.string_at(v, "$.user").alias("editor"),
        *[take(v).alias(name) for name, take in more.items()],
    )
    # The fields come out of a generator so that filters on them (valid rows
    # only, say) stay above the JSON parse instead of re-parsing inside the
    # pushed-down filter; the variant is parsed once per envelope.
    parsed = envelopes.withColumn("_v", J.parse(F.col("value")))
    return parsed.select(*envelopes.columns, F.inline(F.array(fields)))


def first_envelope_per_event(events: DataFrame, fields: list[str]) -> DataFrame:
    """One row per meta_id among valid envelopes: the first by (timestamp, partition, offset).

    A ``min(struct(...))`` aggregate, so republished or redelivered copies of a
    hot event are combined map-side before the shuffle.
    """
    valid = events.filter(F.col("reason").isNull())
    packed = F.min(F.struct("timestamp", "partition", "offset", *fields)).alias("_f")
    return valid.groupBy("meta_id").agg(packed).select(
        "meta_id", *[F.col(f"_f.{c}").alias(c) for c in ["timestamp", "partition", "offset", *fields]])


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return envelopes.dropDuplicates(["topic", "partition", "offset"])


def split_key_value(lines: DataFrame, col: str = "value", sep: str = ":") -> DataFrame:
    """``key<sep>value`` lines to (key, value, rejected); split at the first separator.

    A line without the separator is rejected, with null key and value.
    """
    line = F.col(col)
    at = F.instr(line, sep) if sep else F.lit(0)
    ok = F.coalesce(at > 0, F.lit(False))
    return lines.select(
        F.when(ok, F.substring(line, F.lit(1), at - 1)).alias("key"),
        F.when(ok, F.substring(line, at + len(sep), F.length(line))).alias("value"),
        (~ok).alias("rejected"))


def partition_lag(envelopes: DataFrame, committed: DataFrame) -> DataFrame:
    """End offset (max + 1), committed offset and lag per (topic, partition).

    ``committed`` has at most one row per partition; partitions only in it give
    no row. It is joined after the envelopes are reduced to one row per
    partition, so both join sides are small.
    """
    ends = envelopes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    c = committed.select("topic", "partition", F.col("offset").alias("committed"))
    return (ends.join(c, ["topic", "partition"], "left")
            .withColumn("lag", F.col("end_offset") - F.col("committed"))
            .select("topic", "partition", "end_offset", "committed", "lag"))


def replay_from(envelopes: DataFrame, starts: DataFrame | None) -> DataFrame:
    """Distinct envelopes at or after each partition's start offset.

    ``starts`` (partition, start) lists the partitions that do not start from
    the earliest offset; it has one row per partition, so broadcasting it is
    bounded by the partition count.
    """
    rows = envelopes
    if starts is not None:
        s = F.broadcast(starts.select(F.col("partition").alias("_p"), F.col("start").alias("_s")))
        rows = (rows.join(s, rows["partition"] == s["_p"], "left")
                .filter(F.col("_s").isNull() | (F.col("offset") >= F.col("_s"))).drop("_p", "_s"))
    return distinct_envelopes(rows).select(*ENVELOPE_COLUMNS).orderBy("partition", "offset")
