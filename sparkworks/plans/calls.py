"""Jobs over calculator and greeting call messages.

Messages arrive as rows (call_id, seq, method, number, first_name, received_at);
retransmitted copies repeat a (call_id, seq), so every job keeps one message
per (call_id, seq) before computing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.functions.primes import prime_factors
from sparkworks.functions.scalar import checked_sqrt, exact_long_sum, text_template
from sparkworks.operators.ordered import record_highs
from sparkworks.operators.relational import distinct_on
from sparkworks.sources.tables import read_table

_MESSAGES_SQL = "(SELECT DISTINCT call_id, seq, method, number, first_name FROM rpc_messages WHERE method = '{m}')"

# Sum calls: count of numbers and their exact sum, null outside the 64-bit range.
CALL_SUMS_SQL = f"""
SELECT call_id, count(number) AS numbers,
       CASE WHEN count(number) = 0 THEN 0
            WHEN sum(CAST(number AS HUGEINT)) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(sum(CAST(number AS HUGEINT)) AS BIGINT) END AS total
FROM {_MESSAGES_SQL.format(m='Sum')} GROUP BY call_id
"""

# Average calls with at least one number: count and mean.
CALL_AVERAGES_SQL = f"""
SELECT call_id, count(number) AS n,
       CAST(sum(CAST(number AS HUGEINT)) AS DOUBLE) / count(number) AS mean
FROM {_MESSAGES_SQL.format(m='Average')} GROUP BY call_id HAVING count(number) > 0
"""

# Maximum calls: messages above 0 and every earlier number in seq order.
CALL_RECORD_HIGHS_SQL = f"""
WITH t AS (SELECT call_id, seq, number FROM {_MESSAGES_SQL.format(m='Maximum')} WHERE number IS NOT NULL),
b AS (SELECT *, max(number) OVER (PARTITION BY call_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t)
SELECT call_id, seq, number FROM b WHERE number > 0 AND (before IS NULL OR number > before)
"""

# SquareRoot calls: root for non-negative numbers, an error text for negative ones.
CALL_SQUARE_ROOTS_SQL = f"""
SELECT call_id, seq, number,
       CASE WHEN number >= 0 THEN sqrt(number) END AS root,
       CASE WHEN number < 0 THEN 'Received negative number: ' || CAST(number AS VARCHAR) END AS error
FROM {_MESSAGES_SQL.format(m='SquareRoot')}
"""

# GreetManyTimes: ten numbered replies per message.
GREET_MANY_TIMES_SQL = f"""
SELECT call_id, seq, CAST(i AS INTEGER) AS i,
       'Hello ' || coalesce(first_name, '') || ', number ' || CAST(i AS VARCHAR) AS reply
FROM {_MESSAGES_SQL.format(m='GreetManyTimes')}, range(1, 11) AS r(i)
"""

# LongGreet: one greeting per call folding names in seq order.
LONG_GREET_CONCAT_SQL = f"""
SELECT call_id, string_agg('Hello ' || coalesce(first_name, '') || '! ', '' ORDER BY seq) AS result
FROM {_MESSAGES_SQL.format(m='LongGreet')} GROUP BY call_id
"""



def messages(spark: SparkSession, base_dir: str, *methods: str) -> DataFrame:
    """One row per (call_id, seq) of the given methods; retransmissions dropped."""
    rows = read_table(spark, base_dir, "rpc_messages").select(
        "call_id", "seq", "method", "number", "first_name", "received_at")
    if methods:
        rows = rows.filter(F.col("method").isin(*methods))
    return distinct_on(rows, ["call_id", "seq"])


def call_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Sum call: how many numbers it carried and their exact 64-bit sum (null on overflow)."""
    msgs = messages(spark, base_dir, "Sum")
    return msgs.groupBy("call_id").agg(
        F.count("number").alias("numbers"),
        F.when(F.count("number") == 0, F.lit(0).cast("long"))
         .otherwise(exact_long_sum(F.col("number"))).alias("total"))


def call_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Average call with numbers: count and mean as a double."""
    msgs = messages(spark, base_dir, "Average").filter(F.col("number").isNotNull())
    return mean_of_numbers(msgs)


def mean_of_numbers(msgs: DataFrame) -> DataFrame:
    """Count and exact-sum mean of the non-null numbers per call."""
    total = F.sum(F.col("number").cast("decimal(38,0)")).cast("double")
    return msgs.groupBy("call_id").agg(F.count("number").alias("n"), (total / F.count("number")).alias("mean"))


def call_record_highs(spark: SparkSession, base_dir: str, floor: int | None = 0) -> DataFrame:
    """Per Maximum call, the numbers above ``floor`` and every earlier number in seq order.

    Very long calls are cut into ordered slices by the prefix scan, so one call
    never has to fit in a single task.
    """
    msgs = messages(spark, base_dir, "Maximum").select("call_id", "seq", "number")
    return record_highs(msgs, ["call_id"], ["seq"], "number", floor=floor).select("call_id", "seq", "number")


def call_square_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square root per SquareRoot message, or an error for a negative number."""
    msgs = messages(spark, base_dir, "SquareRoot")
    root, error = checked_sqrt(F.col("number"))
    return msgs.select("call_id", "seq", "number", root.alias("root"), error.alias("error"))


def call_prime_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per prime factor (with multiplicity, ascending) of each Primes message."""
    msgs = messages(spark, base_dir, "Primes").filter(F.col("number") >= 2)
    factors = msgs.select("call_id", "seq", F.posexplode(prime_factors(F.col("number"))).alias("_p", "factor"))
    return factors.select("call_id", "seq", (F.col("_p") + 1).cast("int").alias("pos"), "factor")


def greet_many_times(spark: SparkSession, base_dir: str, times: int = 10) -> DataFrame:
    """``times`` numbered replies per GreetManyTimes message."""
    msgs = messages(spark, base_dir, "GreetManyTimes")
    fanned = msgs.select("call_id", "seq", "first_name",
                         F.explode(F.sequence(F.lit(1), F.lit(times))).alias("i"))
    return fanned.select("call_id", "seq", F.col("i").cast("int"),
                         text_template("Hello %s, number %d", F.col("first_name"), F.col("i")).alias("reply"))


def long_greet_concat(spark: SparkSession, base_dir: str, chunk: int = 1024) -> DataFrame:
    """One greeting per LongGreet call: 'Hello NAME! ' folded over its messages in seq order.

    The fold is done in two ordered steps, first within runs of ``chunk``
    consecutive seq numbers and then over the runs, so no single sort has to
    hold a whole long call; only the final string is per call.
    """
    msgs = messages(spark, base_dir, "LongGreet")
    parts = msgs.select("call_id", "seq",
                        F.concat(F.lit("Hello "), F.coalesce("first_name", F.lit("")), F.lit("! ")).alias("_g"),
                        F.floor(F.col("seq") / chunk).alias("_run"))
    runs = parts.groupBy("call_id", "_run").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "_g"))), lambda x: x["_g"]),
                     "").alias("_text"))
    return runs.groupBy("call_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_run", "_text"))),
                                 lambda x: x["_text"]), "").alias("result"))
