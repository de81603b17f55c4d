"""Prefix aggregates over an ordered sequence, safe for hot groups.

A plain ``Window.partitionBy(group).orderBy(seq)`` sends a whole group to one
task, so one hot key (a very long call, a very active user, or the global order
with no group at all) serialises the job. Here the rows are range-partitioned on
``(group, order)`` first, so a hot group is cut into contiguous slices spread over
many tasks, and stored in buckets by slice. Each slice computes its local prefix in
place with a window over ``(slice, group)``. Only a slice's first and last group can
go on in another slice, so a table of at most two rows per slice supplies what the
earlier slices of the same group carry in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.sources.tables import bucketed

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _slices(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partition on ``keys`` and number the slices, stored once.

    Range bounds come from sampling, and Spark samples again, with another
    seed, whenever the plan is re-run; both branches of the carry join must see
    the same slices, so they read stored ones (which also survive executor loss).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in keys]
    return bucketed(df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()), "_slice", deal=False)


def prefix_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column | str,
    how: str,
    out_col: str,
    inclusive: bool = True,
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the ``how`` (sum, max or min) of ``value`` over the rows of
    the same group that come before the row in ``order_cols`` order (and the row
    itself when ``inclusive``). ``order_cols`` must order each group totally; nulls
    sort first. An empty exclusive sum is 0, an empty max or min is null.
    ``total_col`` optionally adds the aggregate over the whole group.
    """
    agg = _AGGS[how]
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    value_col = F.col(value) if isinstance(value, str) else value
    sliced = _slices(df.withColumn("_v", value_col), group_cols + order_cols, partitions)

    in_slice = Window.partitionBy("_slice", *group_cols)
    local_w = (in_slice.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
               .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = sliced.withColumn("_local", agg("_v").over(local_w))
    if total_col:
        local = local.withColumn("_own", agg("_v").over(in_slice))

    keys = [f"_k{i}" for i in range(len(group_cols))]
    part = (sliced.groupBy("_slice", *[F.col(c).alias(k) for c, k in zip(group_cols, keys)])
            .agg(agg("_v").alias("_part")))
    ends = F.struct(*keys, "_part")
    ends = part.groupBy("_slice").agg(F.array_distinct(F.array(F.min(ends), F.max(ends))).alias("_ends")).select(
        F.col("_slice").alias("_cslice"), F.inline("_ends"))
    group_w = Window.partitionBy(*keys)
    carry = ends.withColumn("_carry", agg("_part").over(
        group_w.orderBy("_cslice").rowsBetween(Window.unboundedPreceding, -1)))
    if total_col:
        carry = carry.withColumn("_total", agg("_part").over(group_w))
    cond = [F.col("_slice") == F.col("_cslice")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
    joined = local.join(F.broadcast(carry.drop("_part")), on=cond, how="left")

    if how == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    elif how == "max":
        result = F.greatest(F.col("_local"), F.col("_carry"))
    else:
        result = F.least(F.col("_local"), F.col("_carry"))
    out = joined.withColumn(out_col, result)
    if total_col:
        out = out.withColumn(total_col, F.coalesce("_total", "_own"))
    return out.drop("_v", "_slice", "_local", "_own", "_carry", "_total", "_cslice", *keys)


def sequence_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group in ``order_cols`` order
    (``row_number``), without sending any group to a single task. With no group
    columns this is the global position."""
    return prefix_aggregate(df, group_cols, order_cols, F.lit(1).cast("long"), "sum",
                            out_col, inclusive=True, total_col=total_col,
                            partitions=partitions)


def record_highs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    floor: float | int | None = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Rows whose value is strictly greater than every earlier value of the group
    (in ``order_cols`` order) and, when ``floor`` is not None, than ``floor``.
    Rows with a null value are skipped."""
    kept = df.filter(F.col(value_col).isNotNull())
    scanned = prefix_aggregate(kept, group_cols, order_cols, value_col, "max",
                               "_before", inclusive=False, partitions=partitions)
    beats = F.col("_before").isNull() | (F.col(value_col) > F.col("_before"))
    if floor is not None:
        beats = beats & (F.col(value_col) > F.lit(floor))
    return scanned.filter(beats).drop("_before")
