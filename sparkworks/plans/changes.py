"""Batch jobs over change-event envelopes of a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.changes import (
    first_envelope_per_event, partition_lag as lag_per_partition, replay_from, with_event_fields,
)
from sparkworks.operators.validation import outcome, read_outcomes
from sparkworks.session import scratch_dir
from sparkworks.sources.files import write_table
from sparkworks.sources.tables import read_table

# Envelope validity in DuckDB's JSON functions, and the bot label.
CHANGE_EVENTS_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                 THEN value END AS obj
  FROM change_envelopes
)
SELECT key, value, topic, partition, "offset", timestamp,
       CASE WHEN obj IS NULL THEN 'malformed_json'
            WHEN coalesce(json_type(obj, '$.meta.id') <> 'VARCHAR'
                          OR json_extract_string(obj, '$.meta.id') = '', true) THEN 'missing_id' END AS reason,
       CASE WHEN json_type(obj, '$.meta.id') = 'VARCHAR' THEN json_extract_string(obj, '$.meta.id') END AS meta_id_str,
       CASE WHEN obj IS NULL OR json_type(obj, '$.bot') IS NULL THEN ''
            WHEN json_type(obj, '$.bot') = 'BOOLEAN' AND json_extract(obj, '$.bot') = 'true' THEN 'bot'
            WHEN json_type(obj, '$.bot') = 'VARCHAR' AND json_extract_string(obj, '$.bot') = 'true' THEN 'bot'
            WHEN json_type(obj, '$.bot') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(obj, '$.bot') AS HUGEINT) <> 0 THEN 'bot'
            ELSE 'non-bot' END AS label,
       CASE WHEN json_type(obj, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(obj, '$.meta.domain') END AS domain,
       CASE WHEN json_type(obj, '$.user') = 'VARCHAR' THEN json_extract_string(obj, '$.user') END AS editor,
       CASE WHEN json_type(obj, '$.meta.dt') = 'VARCHAR'
            THEN CAST(try_strptime(json_extract_string(obj, '$.meta.dt'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ) END
         AS event_time
FROM j
"""

# Each envelope with its meta.id and rejection reason.
CHANGE_VALIDATION_SQL = f"""
SELECT topic, partition, "offset", CASE WHEN reason IS NULL OR reason = 'missing_id' THEN meta_id_str END AS meta_id, reason
FROM ({CHANGE_EVENTS_SQL})
"""

# Distinct events, first envelope per meta.id by (timestamp, partition, offset).
FIRST_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY meta_id_str ORDER BY timestamp, partition, "offset") AS rn
  FROM ({CHANGE_EVENTS_SQL}) WHERE reason IS NULL) WHERE rn = 1
"""

# Share of labelled events made by bots, per domain.
BOT_SHARE_BY_DOMAIN_SQL = f"""
SELECT domain, count(*) AS events,
       count(*) FILTER (WHERE label = 'bot') AS bot_events,
       count(*) FILTER (WHERE label = '') AS unlabelled,
       CASE WHEN count(*) - count(*) FILTER (WHERE label = '') > 0
            THEN CAST(count(*) FILTER (WHERE label = 'bot') AS DOUBLE)
                 / (count(*) - count(*) FILTER (WHERE label = '')) END AS bot_share
FROM ({FIRST_EVENTS_SQL}) GROUP BY domain
"""

# Distinct envelopes from the earliest offsets, by partition and offset.
REPLAY_FROM_OFFSETS_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM change_envelopes
ORDER BY partition, "offset"
"""


def envelopes(spark: SparkSession, base_dir: str, spread: bool = False) -> DataFrame:
    """The change_envelopes table (``spread`` as in :func:`read_table`)."""
    return read_table(spark, base_dir, "change_envelopes", spread=spread)


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes with their parsed event fields and validation result."""
    return with_event_fields(envelopes(spark, base_dir, spread=True))


def change_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every envelope with its meta.id and reject reason; valid rows and rejects are
    written to separate tables, and the job returns both, read back."""
    checked = events(spark, base_dir).select("topic", "partition", "offset", "meta_id", "reason")
    out = out_dir or scratch_dir(spark, "change_validation")
    # One pass writes both outputs: outcome=valid and outcome=rejected folders.
    write_table(checked.withColumn("outcome", outcome(F.col("reason"))), out, partition_by=["outcome"])
    valid, rejects = read_outcomes(spark, out)
    return valid.unionByName(rejects).select("topic", "partition", "offset", "meta_id", "reason")


def first_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct valid event: its first envelope and parsed fields."""
    return first_envelope_per_event(events(spark, base_dir), ["label", "domain", "event_time", "editor"])


def bot_share_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, bot events, unlabelled events and the bot share per wiki domain."""
    ev = first_events(spark, base_dir)
    per_domain = ev.groupBy("domain").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("label") == "bot", 1)).alias("bot_events"),
        F.count(F.when(F.col("label") == "", 1)).alias("unlabelled"))
    labelled = F.col("events") - F.col("unlabelled")
    return per_domain.withColumn(
        "bot_share", F.when(labelled > 0, F.col("bot_events").cast("double") / labelled))


def distinct_editors_per_domain_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct editing users per domain from a mergeable HyperLogLog sketch.

    Exact while a domain has few editors (the sketch keeps a list of hashes),
    about 0.8% relative error beyond that at ``lg_k`` 14.
    """
    ev = first_events(spark, base_dir).filter(F.col("editor").isNotNull())
    return ev.groupBy("domain").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("editor", lg_k)).alias("editors_estimate"))


def partition_lag(spark: SparkSession, base_dir: str, committed: DataFrame) -> DataFrame:
    """End offset, committed offset and lag per topic partition for one consumer group."""
    return lag_per_partition(envelopes(spark, base_dir), committed)


def replay_from_offsets(spark: SparkSession, base_dir: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Distinct envelopes from the given start offset of each partition (earliest
    where none is given), ordered by partition and offset."""
    start_df = None
    if starts:
        start_df = spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()],
                                         "partition int, start long")
    return replay_from(envelopes(spark, base_dir), start_df)
