"""Jobs over the people table: selections, per-age statistics and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.relational import count_by_key, mean_by_key, sql_over_view, truncated_mean_by_key
from sparkworks.sources.tables import read_table

# People older than 18, with their age ten years on.
PEOPLE_OVER_AGE_SQL = """
SELECT id, name, age, age + 10 AS age_later FROM people WHERE age > 18
"""

# Mean declared friends per age: raw, and the exact quotient rounded half away from zero.
FRIENDS_BY_AGE_MEAN_SQL = """
SELECT age,
       avg(friends) AS avg_friends,
       CASE WHEN count(friends) > 0 THEN
         CAST(sign(sum(friends)) * ((abs(CAST(sum(friends) AS HUGEINT)) * 200 + count(friends))
              // (2 * count(friends))) AS DOUBLE) / 100 END AS avg_friends_2,
       count(*) AS n
FROM people WHERE age IS NOT NULL
GROUP BY age ORDER BY age
"""

# Friends per age from sums and counts, mean truncated toward zero.
FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CAST(sum(friends) AS BIGINT) AS total, count(*) AS n,
       CAST(trunc(sum(friends) / count(*)) AS BIGINT) AS avg_friends_int
FROM people WHERE age IS NOT NULL AND friends IS NOT NULL
GROUP BY age ORDER BY age
"""

# People aged 13 to 19 inclusive.
TEENAGERS_SQL = """
SELECT id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19
"""

# Rows per age, null age as its own group.
PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def people_over_age(spark: SparkSession, base_dir: str, min_age: int = 18,
                    shift: int = 10) -> DataFrame:
    """People strictly older than ``min_age`` (compared as numbers), with age + shift."""
    people = _people(spark, base_dir)
    return (people.filter(F.col("age") > F.lit(min_age))
            .select("id", "name", "age", (F.col("age") + F.lit(shift)).cast("int").alias("age_later")))


def friends_by_age_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean declared friends per age, raw and rounded to 2 decimals, ordered by age."""
    people = _people(spark, base_dir).filter(F.col("age").isNotNull())
    stats = mean_by_key(people, "age", "friends", scale=2)
    return stats.select("age", F.col("avg_raw").alias("avg_friends"),
                        F.col("avg_rounded").alias("avg_friends_2"), "n").orderBy("age")


def friends_by_age_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friends per age from partial sums and counts, the mean truncated toward zero."""
    people = _people(spark, base_dir).filter(F.col("age").isNotNull())
    stats = truncated_mean_by_key(people, "age", "friends")
    return stats.select("age", "total", "n",
                        F.col("avg_int").alias("avg_friends_int")).orderBy("age")


def teenagers(spark: SparkSession, base_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """People aged ``lo`` to ``hi`` inclusive, all columns as stored, selected in
    SQL over a view of the table."""
    query = (f"SELECT id, name, age, friends FROM {{people}} "
             f"WHERE age BETWEEN {int(lo)} AND {int(hi)}")
    return sql_over_view(query, people=_people(spark, base_dir))


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of people per age, null age first."""
    return count_by_key(_people(spark, base_dir), ["age"]).orderBy(F.col("age").asc_nulls_first())
