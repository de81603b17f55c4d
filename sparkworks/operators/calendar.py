"""Complete daily series from readings with gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_days(df: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """One row per key and calendar day from the first to the last day of the key:
    keys, ``day``, ``value`` as double and ``filled``.

    ``df`` has at most one row per key and day, without nulls in ``day`` and ``value``.
    On days it lacks, the value lies on the straight line between the nearest ones
    before and after. Each row brings forth the gap behind it, so only readings are put
    in order, and a key has no more of them than days.
    """
    in_order = Window.partitionBy(*keys).orderBy(day)
    paired = df.select(*keys, day, value, F.lead(day).over(in_order).alias("_next_day"), F.lead(value).over(in_order).alias("_next"))
    days = F.coalesce(F.date_diff("_next_day", day), F.lit(1))
    steps = paired.withColumn("_days", days).withColumn("_step", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)))
    between = (F.col(value) * (F.col("_days") - F.col("_step")) + F.col("_next") * F.col("_step")) / F.col("_days")
    return steps.select(*keys, F.date_add(day, F.col("_step")).alias(day),
                        F.when(F.col("_step") == 0, F.col(value).cast("double")).otherwise(between).alias(value),
                        (F.col("_step") > 0).alias("filled"))
