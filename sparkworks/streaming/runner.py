"""Stream sources over landed files and sinks that survive restarts.

Every query keeps its progress in a checkpoint folder: Spark records the files
a micro-batch read before the batch runs and commits the batch after the sink
wrote it, so a stop and restart neither loses nor repeats input. Sinks are
idempotent per batch id, so a batch replayed after a failure overwrites its own
output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparkworks.operators.relational import latest_per_key


def file_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet", glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream, oldest first; ``glob`` narrows the names."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 spread: bool = False) -> DataFrame:
    """A landed Parquet table read as a file stream.

    ``<base_dir>/<name>.parquet`` is either one file (then the folder is
    streamed with a name filter) or a folder of part files that keep landing.
    With ``spread``, a table that lands in fewer splits than the cluster has
    cores is dealt round-robin over that many tasks in every micro-batch, for
    streams whose per-row parsing dominates.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    if _is_file(spark, path):
        stream = file_stream(spark, base_dir, batch.schema, glob=f"{name}.parquet",
                             max_files_per_trigger=max_files_per_trigger)
    else:
        stream = file_stream(spark, path, batch.schema, glob="*.parquet", max_files_per_trigger=max_files_per_trigger)
    cores = spark.sparkContext.defaultParallelism
    if spread and batch.rdd.getNumPartitions() < cores:
        stream = stream.repartition(cores)
    return stream


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the path's file system (one call)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isFile())


def run(writer: DataStreamWriter, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; by default process everything available and stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if until_done:
        w = w.trigger(availableNow=True)
    query = w.start()
    if until_done:
        query.awaitTermination()
    return query


def snapshot_sink(out: str, order: Sequence = ()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer for complete mode: each trigger overwrites the whole
    result (sorted when ``order`` is given), so a replayed batch writes the same.

    A sort reads its input twice, first to choose the ranges. The batch is therefore kept
    on disk meanwhile; otherwise its shuffle and its state would be read twice as well.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if not order:
            batch.write.mode("overwrite").parquet(out)
            return
        kept = batch.persist(StorageLevel.DISK_ONLY)
        try:
            kept.orderBy(*order).write.mode("overwrite").parquet(out)
        finally:
            kept.unpersist()
    return write


def batch_sink(out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that keeps every batch under ``batch_id=<id>``; a
    replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Everything a :func:`batch_sink` wrote, with its batch_id."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(out)


def latest_updates(spark: SparkSession, out: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Final state of an update-mode stream: the last emitted row per key."""
    rows = read_batches(spark, out, schema)
    return latest_per_key(rows, keys, ["batch_id"]).drop("batch_id")


def append_files(df: DataFrame, out: str, fmt: str = "parquet") -> DataStreamWriter:
    """Append-mode file sink; its own log makes each batch's files visible exactly once."""
    return df.writeStream.format(fmt).outputMode("append").option("path", out)


def stamp_ingest_time(df: DataFrame, col: str = "ingest_time") -> DataFrame:
    """Add the processing time at which each row is read."""
    return df.withColumn(col, F.current_timestamp())
