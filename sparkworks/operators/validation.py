"""Separating valid rows from rejects, each reject with its reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_rejects(df: DataFrame, reason: Column | str = "reason") -> tuple[DataFrame, DataFrame]:
    """Valid rows (null reason) and rejects (with their reason), from one pass of rules."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.filter(r.isNull()), df.filter(r.isNotNull())


def outcome(reason: Column) -> Column:
    """'valid' for rows without a reject reason, else 'rejected' (an output folder name)."""
    return F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))


def read_outcomes(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejects of a table written partitioned by :func:`outcome`."""
    rows = spark.read.parquet(path)
    return (rows.filter(F.col("outcome") == "valid").drop("outcome"),
            rows.filter(F.col("outcome") == "rejected").drop("outcome"))


