"""Reading and writing message topics through Spark's Kafka source and sink.

The connector (``spark-sql-kafka-0-10``) must be on the classpath; the
decoding and encoding halves below are plain DataFrame code and work on any
DataFrame in the Kafka source schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkworks.operators.changes import ENVELOPE_COLUMNS


def decode_envelope(records: DataFrame) -> DataFrame:
    """Kafka rows (binary key and value) to the envelope: key, value, topic,
    partition, offset, timestamp, with key and value decoded as UTF-8 text."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "topic", "partition", "offset", "timestamp")


def encode_for_topic(df: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Rows to the Kafka sink's (key, value) text columns; no key spreads records
    over partitions, a key keeps equal keys in one partition."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.select(key.alias("key"), F.col(value_col).cast("string").alias("value"))


def topic_read(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               **options) -> DataFrame:
    """Subscribe to ``topic`` as a stream of envelopes; ``starting`` is 'earliest',
    'latest' or a JSON map of per-partition offsets."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).options(**options).load())
    return decode_envelope(raw).select(*ENVELOPE_COLUMNS)


def topic_write(df: DataFrame, servers: str, topic: str, value_col: str = "value", key_col: str | None = None,
                **options) -> DataStreamWriter:
    """A stream writer publishing (key, value) text records to ``topic``; producer
    settings pass through as ``kafka.*`` options (e.g. ``kafka.linger.ms``)."""
    return (encode_for_topic(df, value_col, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).options(**options))
