"""Loading the raw Parquet tables the jobs receive, and tables kept while a job runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkworks.session import scratch_dir


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None,
               spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Projections and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers should select only what they use. With ``spread``,
    the selected ``columns`` of a table that arrives in fewer splits than the
    cluster has cores (a few large files) are dealt round-robin over that many
    tasks, for jobs whose per-row work (regex, JSON) dominates; a table
    already read in at least that many splits is left as it is.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def bucketed(df: DataFrame, *keys: str, deal: bool = True) -> DataFrame:
    """``df`` stored once, bucketed by ``keys``, for joins and windows on them.

    Each use then reads the stored buckets in place instead of shuffling them. Rows
    are dealt out by ``keys`` first, unless ``deal`` is False: for rows whose tasks
    hold a value of ``keys`` each already. Only the files remain; the table leaves the
    catalogue at once.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(n, *keys) if deal else df
    rows.write.bucketBy(n, *keys).option("path", scratch_dir(spark, "bucketed")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
