"""Jobs over customer orders: spend per customer and how many customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.relational import total_by_key
from sparkworks.sources.tables import read_table

# Exact spend per customer: amounts rounded to cents as decimal(18,2), summed exactly.
CUSTOMER_SPEND_SQL = """
SELECT o_custkey AS customer_id,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM orders
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
ORDER BY total, customer_id
"""

# Share of each month's new customers who order again, per month since their first order.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT o_custkey AS customer, CAST(date_trunc('month', o_orderdate) AS DATE) AS month
                FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort_month FROM active),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts WHERE month = cohort_month GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spent per customer, exact to the cent, ascending by total then customer."""
    orders = (read_table(spark, base_dir, "orders")
              .select(F.col("o_custkey").alias("customer_id"), "o_totalprice")
              .filter(F.col("customer_id").isNotNull()))
    return total_by_key(orders, "customer_id", "o_totalprice", out_col="total")


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each month's new customers order again in every later month.

    Orders are first reduced to one row per customer and month, which also
    carries the customer's first month to the second, much smaller, aggregate.
    """
    # A month counted from year 0, so that months subtract as numbers.
    day = F.col("o_orderdate").cast("date")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    orders = (read_table(spark, base_dir, "orders").select(F.col("o_custkey").alias("customer"), "o_orderdate")
              .dropna())
    active = orders.select("customer", month).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    counts = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    # One row per pair of months from here on.
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("month"))
    return counts.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))
