"""Grouped statistics, rankings, lookups and de-duplication.

All aggregates are Spark built-ins, so they run as partial (map-side) plus final
aggregation: a hot key is collapsed inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.session import ensure_checkpoint_dir


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal on ``keys`` are exact copies."""
    return df.dropDuplicates(list(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple (nulls lowest).

    Implemented as ``max(struct(order..., columns...))``: an ordinary aggregate
    with a partial stage, so a key with many versions never meets in one task.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def value_histogram(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per non-null value of ``col``, ordered by value."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col)).orderBy(col))


def count_by_key(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per group; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only k candidates, so nothing close to the input size is sorted. The
    window that numbers the k survivors runs over k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_by_count(df: DataFrame, key: str, k: int = 10, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent keys; ties go to the smaller key."""
    counts = count_by_key(df, [key], count_col)
    ranked = top_k(counts, [F.col(count_col).desc(), F.col(key).asc()], k)
    return ranked.select("rank", key, count_col)


def total_by_key(df: DataFrame, key: str, amount: str, out_col: str = "total",
                 scale: int = 2) -> DataFrame:
    """Exact decimal total per key, ascending by total then key."""
    money = F.col(amount).cast(f"decimal(18,{scale})")
    return (df.groupBy(key).agg(F.sum(money).cast(f"decimal(18,{scale})").alias(out_col))
            .orderBy(F.col(out_col).asc(), F.col(key).asc()))


def round_half_away_ratio(num: str, den: str, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, computed with
    exact integer division of the column values (no double rounding); a double."""
    unit = 10 ** scale
    q = F.expr(f"(abs(cast({num} as decimal(38,0))) * {2 * unit} + {den}) div (2 * cast({den} as decimal(38,0)))")
    return F.when(F.col(den) > 0, (F.signum(F.col(num)) * q / F.lit(unit)).cast("double"))


def mean_by_key(df: DataFrame, key: str, value: str, scale: int = 2) -> DataFrame:
    """Raw mean, exact mean rounded half away from zero, and row count per key."""
    sums = df.groupBy(key).agg(
        F.avg(value).alias("avg_raw"),
        F.sum(value).alias("_sum"),
        F.count(value).alias("_cnt"),
        F.count(F.lit(1)).alias("n"))
    return (sums.withColumn("avg_rounded", round_half_away_ratio("_sum", "_cnt", scale))
            .drop("_sum", "_cnt"))


def truncated_mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Partial sums and counts per key, then the mean truncated toward zero."""
    kept = df.filter(F.col(value).isNotNull())
    return (kept.groupBy(key)
            .agg(F.sum(value).cast("long").alias("total"), F.count(F.lit(1)).alias("n"))
            .withColumn("avg_int", F.expr("total div n")))


def extreme_by_key(df: DataFrame, key: str, value: str, how: str,
                   factor: float = 1.0, out_col: str = "value") -> DataFrame:
    """Smallest (``how='min'``) or largest (``'max'``) non-null value per key, scaled."""
    agg = F.min if how == "min" else F.max
    return df.groupBy(key).agg((agg(value) * F.lit(factor)).alias(out_col))


def rows_at_min(df: DataFrame, col: str) -> DataFrame:
    """All rows tied at the global minimum of ``col``.

    The rows are checkpointed, so finding the minimum and filtering by it do not
    compute them twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Finding the minimum computes the rows, so the checkpoint need not.
    rows = df.checkpoint(eager=False)
    return rows.filter(F.col(col) == F.lit(rows.agg(F.min(col)).first()[0]))


def attach_to_few(few: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Attach dimension columns to a result of a few rows (a top-k, one row).

    The few rows are checkpointed once (a tiny write), so the pipeline that
    produced them does not run twice; their keys are broadcast (bounded by the
    row count) to cut the dimension down map-side, so a large dimension is
    never shuffled for a handful of rows. Keys missing from ``dim`` give null.
    """
    ensure_checkpoint_dir(few.sparkSession)
    few = few.checkpoint(eager=True)
    keys = F.broadcast(few.select(on).distinct())
    wanted = dim.select(on, *cols).join(keys, on)
    return few.join(wanted, on, "left")


def lookup(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Attach ``cols`` of a dimension whose ``on`` key is unique; misses give null.

    No broadcast hint: Spark broadcasts the dimension when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks at run
    time), and falls back to a shuffle join beyond it.
    """
    return df.join(dim.select(on, *cols), on=on, how="left")


def sql_over_view(query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as temporary views.

    ``query`` names each table as ``{name}``. Spark names the views itself and drops
    them once the query is planned.
    """
    if not tables:
        raise ValueError("at least one table is required")
    return next(iter(tables.values())).sparkSession.sql(query, **tables)
