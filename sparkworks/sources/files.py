"""Readers for landed text, CSV and JSON files, and writers for sinks and tables.

Readers take a declared schema wherever one is known: no inference pass over
the data, and only the declared leading columns are materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamp text with microseconds, so JSON and CSV round trips lose no precision.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options that keep text exactly as written: no trimming of outer spaces.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quotes within quoted text are doubled.
_AS_WRITTEN = {**_KEEP_SPACES, "escape": '"'}
# Only a field with nothing in it is null: "" is empty text. The mark stands for such a field
# while Spark reads and never occurs in text. Quoted text may hold line breaks, so a file is
# read by one task; pass multiLine="false" for large files without any. Lines end in \n unless
# lineSep says otherwise: Spark's guess goes by the first line break, which text may hold too.
_READ_EXACTLY = {**_AS_WRITTEN, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true",
                 "lineSep": "\n"}


def file_name(col: Column | None = None) -> Column:
    """Base name of the file a row was read from."""
    return F.regexp_extract(F.input_file_name() if col is None else col, r"([^/]+)$", 1)


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str | None):
    old = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if value is not None:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def scan_text(spark: SparkSession, path: str, with_path: bool = False, listing_tasks: int | None = None,
              **options) -> DataFrame:
    """One row per line (``value``); optionally the source file path as ``path``.

    Landed folders can hold thousands of small files in ``key=value`` folders;
    Spark lists them with a parallel job, one task per folder by default.
    ``listing_tasks`` caps that job's tasks so each lists many folders.
    """
    tasks = str(listing_tasks) if listing_tasks else None
    with _session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        df = spark.read.options(**options).text(path)
    if with_path:
        df = df.withColumn("path", F.col("_metadata.file_path"))
    return df


def scan_csv_schema(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                    **options) -> DataFrame:
    """Headerless delimited text with declared types; fields past the schema are ignored."""
    return spark.read.schema(schema).options(
        **{"sep": sep, "header": "false", "mode": "PERMISSIVE", **_READ_EXACTLY, **options}).csv(path)


def scan_csv_header(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV whose first line names the columns; every column is read as text."""
    return spark.read.options(**{"header": "true", "inferSchema": "false", **_READ_EXACTLY, **options}).csv(path)


def scan_csv_infer(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header, types inferred by a pass over the data.

    A UTF-8 byte-order mark before the header and CRLF line ends are handled by
    the reader; inference costs an extra scan, so prefer a declared schema once
    the layout is known.
    """
    return spark.read.options(header="true", inferSchema="true", **options).csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t",
                   **options) -> DataFrame:
    """Tab-, space- or pipe-separated text with declared types."""
    return scan_csv_schema(spark, path, schema, sep=sep, **options)


def scan_encoded(spark: SparkSession, path: str, schema: StructType | str, sep: str = "|",
                 encoding: str = "ISO-8859-1", **options) -> DataFrame:
    """Delimited text in a legacy encoding, declaring only the leading fields."""
    return scan_csv_schema(spark, path, schema, sep=sep, encoding=encoding, **options)


def scan_json(spark: SparkSession, path: str, schema: StructType | str, **options) -> DataFrame:
    """JSON lines with a declared (possibly partial) schema."""
    return spark.read.schema(schema).options(**options).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = ()) -> None:
    """Write Parquet, optionally partitioned and sorted within each output file.

    With sort keys, rows are range-partitioned on (partition columns, sort
    keys): a partition value holding most rows is cut into many tasks instead of
    one, and each task writes sorted runs into few folders. Overwrite replaces
    the whole target, so a rerun or a retried job leaves the same table.
    """
    out = df
    if sort_within:
        keys = [*partition_by, *sort_within]
        out = out.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",", mode: str = "overwrite",
             **options) -> None:
    """Write CSV (no index column), quoting as needed; null is left out, empty text is ``""``."""
    df.write.mode(mode).options(**{"header": str(header).lower(), "sep": sep, **_AS_WRITTEN, **options}).csv(path)


def sink_text(df: DataFrame, path: str, col: str = "value", partition_by: Sequence[str] = (),
              mode: str = "overwrite") -> None:
    """Write one line per row from a string column, one folder per partition value."""
    writer = df.select(col, *partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def sink_documents(df: DataFrame, path: str, index_col: str, mode: str = "append",
                   fmt: str = "json", spread_by: str | None = None, **options) -> None:
    """Append rows as JSON documents under one folder per value of ``index_col``.

    The index value lives in the folder name (``index=<value>``); documents get
    no caller-chosen id. Rows are range-partitioned on (index, ``spread_by``),
    so a busy index is split over several tasks while small ones share a task,
    and each task writes to few folders.
    """
    docs = df.withColumn("index", F.col(index_col))
    keys = ["index"] + ([spread_by] if spread_by else [])
    docs = docs.repartitionByRange(*[F.col(c) for c in keys])
    docs.write.mode(mode).partitionBy("index").format(fmt).options(**options).save(path)


def read_documents(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "json",
                   listing_tasks: int | None = None, **options) -> DataFrame:
    """Read documents written by :func:`sink_documents`; ``index`` comes back as text.

    ``listing_tasks`` caps the parallel listing of the index folders, as in
    :func:`scan_text`.
    """
    tasks = str(listing_tasks) if listing_tasks else None
    with _session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        return spark.read.schema(schema).format(fmt).options(**options).load(path)


def balanced_buckets(df: DataFrame, n: int, out_col: str = "bucket") -> DataFrame:
    """Number the rows 0, 1, 2, ... across the input partitions and take that
    modulo ``n``, so bucket sizes differ by at most one.

    Each row's position is its partition's offset (a prefix sum over one count
    per input partition, a table bounded by the partition count and so safe to
    broadcast) plus its index within the partition. The input partitioning
    must be deterministic, as it is for a file scan.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_offset", F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    placed = tagged.join(F.broadcast(offsets), "_pid")
    return placed.withColumn(out_col, F.pmod(F.col("_offset") + F.col("_local"), F.lit(n)).cast("int")).drop(
        "_pid", "_local", "_offset")


def sink_partitioned(df: DataFrame, path: str, n: int = 3, key: Column | None = None,
                     fmt: str = "parquet") -> None:
    """Write rows into ``n`` buckets, one folder (file set) per bucket.

    With a key, the bucket is a hash of the key modulo ``n``: equal keys, null
    included, share a bucket. Without one, rows are dealt out evenly (sizes
    within one). The bucket is stored as ``bucket``. Each bucket is written by many tasks.
    """
    if key is not None:
        placed = df.withColumn("bucket", F.pmod(F.hash(key), F.lit(n)).cast("int"))
    else:
        placed = balanced_buckets(df, n)
    # Without a number of its own, Spark sizes the tasks by the data (AQE).
    spread = placed.hint("rebalance", "bucket")
    spread.write.mode("overwrite").partitionBy("bucket").format(fmt).save(path)


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 fmt: str = "parquet") -> None:
    """Create an external table at ``location`` if it does not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} LOCATION '{location}'")


def bulk_append(df: DataFrame, name: str) -> None:
    """Append rows to an existing table by position-checked column names."""
    df.select(*df.sparkSession.table(name).columns).write.mode("append").insertInto(name)


def parse_delimited_lines(lines: DataFrame, fields: Sequence[tuple[str, str]], col: str = "value",
                          sep: str = ",") -> DataFrame:
    """Text lines to typed columns by position (CSV quoting understood).

    Every field is first read as text and then converted with ``try_cast``, so
    an empty field or a bad number becomes null instead of failing the job.
    """
    text_schema = ", ".join(f"`{name}` string" for name, _ in fields)
    parsed = lines.select(F.from_csv(F.col(col), text_schema, {"sep": sep, **_KEEP_SPACES}).alias("_f"))
    return parsed.select(*[F.col(f"_f.{name}").try_cast(kind).alias(name) for name, kind in fields])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert columns to the given types; text that does not convert becomes null."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
