"""Jobs over daily weather-station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.calendar import fill_days
from sparkworks.operators.ordered import record_highs
from sparkworks.operators.relational import distinct_on, extreme_by_key
from sparkworks.sources.tables import read_table

# Lowest TMIN per station in degrees (tenths times 0.1).
STATION_MIN_TEMPERATURE_SQL = """
SELECT station_id, CAST(min(value) AS DOUBLE) * CAST(0.1 AS DOUBLE) AS min_temp_c
FROM readings WHERE measure_type = 'TMIN' GROUP BY station_id
"""

# Highest TMAX per station in degrees.
STATION_MAX_TEMPERATURE_SQL = """
SELECT station_id, CAST(max(value) AS DOUBLE) * CAST(0.1 AS DOUBLE) AS max_temp_c
FROM readings WHERE measure_type = 'TMAX' GROUP BY station_id
"""

# Lowest TMIN and highest TMAX per station from one scan.
STATION_TEMPERATURE_RANGE_SQL = """
SELECT station_id,
       CAST(min(value) FILTER (WHERE measure_type = 'TMIN') AS DOUBLE) * CAST(0.1 AS DOUBLE) AS min_temp_c,
       CAST(max(value) FILTER (WHERE measure_type = 'TMAX') AS DOUBLE) * CAST(0.1 AS DOUBLE) AS max_temp_c
FROM readings WHERE measure_type IN ('TMIN', 'TMAX') GROUP BY station_id
"""

# Precipitation per station and month: total (tenths of mm), days reported and their share.
STATION_PRECIPITATION_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT station_id, ymd, value FROM readings
           WHERE measure_type = 'PRCP' AND value IS NOT NULL AND ymd IS NOT NULL)
SELECT station_id, CAST(ymd // 100 AS INTEGER) AS yyyymm, CAST(sum(value) AS BIGINT) AS total_tenths_mm,
       count(*) AS days_reported,
       CAST(count(*) AS DOUBLE) / day(last_day(make_date(ymd // 10000, (ymd // 100) % 100, 1))) AS reported_share
FROM d GROUP BY station_id, ymd // 100, day(last_day(make_date(ymd // 10000, (ymd // 100) % 100, 1)))
"""

# Days whose TMAX beats every earlier TMAX of the station.
STATION_RECORD_HIGHS_SQL = """
WITH t AS (SELECT DISTINCT station_id, ymd, value FROM readings
           WHERE measure_type = 'TMAX' AND value IS NOT NULL),
b AS (SELECT *, max(value) OVER (PARTITION BY station_id ORDER BY ymd
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t)
SELECT station_id, ymd, value FROM b WHERE before IS NULL OR value > before
"""

# Lowest and highest temperature of every day between a station's first and last valid one, gaps filled along a line.
STATION_DAILY_TEMPERATURES_SQL = """
WITH valid AS (SELECT DISTINCT station_id, measure_type, CAST(try_strptime(CAST(ymd AS VARCHAR), '%Y%m%d') AS DATE) AS day, value
               FROM readings WHERE measure_type IN ('TMIN', 'TMAX') AND value IS NOT NULL AND qflag IS NULL),
pairs AS (SELECT *, lead(day) OVER w AS next_day, lead(value) OVER w AS next_value FROM valid WHERE day IS NOT NULL
          WINDOW w AS (PARTITION BY station_id, measure_type ORDER BY day)),
steps AS (SELECT *, coalesce(next_day - day, 1) AS days, unnest(range(coalesce(next_day - day, 1))) AS step FROM pairs)
SELECT station_id, measure_type, CAST(day + CAST(step AS INTEGER) AS DATE) AS day,
       CASE WHEN step = 0 THEN value / 10 ELSE round((value * (days - step) + next_value * step) / (10 * days), 6) END AS temp_c,
       step > 0 AS filled
FROM steps
"""


def _measure(spark: SparkSession, base_dir: str, measure: str) -> DataFrame:
    readings = read_table(spark, base_dir, "readings").select("station_id", "ymd", "measure_type", "value")
    return readings.filter(F.col("measure_type") == measure)


def station_min_temperature(spark: SparkSession, base_dir: str, factor: float = 0.1) -> DataFrame:
    """Lowest TMIN per station, scaled from tenths to degrees Celsius."""
    rows = _measure(spark, base_dir, "TMIN")
    return extreme_by_key(rows, "station_id", "value", "min", factor, "min_temp_c")


def station_max_temperature(spark: SparkSession, base_dir: str, factor: float = 0.1) -> DataFrame:
    """Highest TMAX per station, scaled from tenths to degrees Celsius."""
    rows = _measure(spark, base_dir, "TMAX")
    return extreme_by_key(rows, "station_id", "value", "max", factor, "max_temp_c")


def station_record_highs(spark: SparkSession, base_dir: str, floor: int | None = None) -> DataFrame:
    """Days on which a station's TMAX beats all its earlier ones (and ``floor``)."""
    rows = distinct_on(_measure(spark, base_dir, "TMAX").filter(F.col("value").isNotNull()),
                       ["station_id", "ymd"])
    highs = record_highs(rows, ["station_id"], ["ymd"], "value", floor=floor)
    return highs.select("station_id", "ymd", "value")


def station_temperature_range(spark: SparkSession, base_dir: str, factor: float = 0.1) -> DataFrame:
    """Lowest TMIN and highest TMAX per station in degrees, from a single scan and
    a single aggregation (conditional aggregates instead of two jobs)."""
    readings = read_table(spark, base_dir, "readings").select("station_id", "measure_type", "value")
    rows = readings.filter(F.col("measure_type").isin("TMIN", "TMAX"))
    return rows.groupBy("station_id").agg(
        (F.min(F.when(F.col("measure_type") == "TMIN", F.col("value"))) * F.lit(factor)).alias("min_temp_c"),
        (F.max(F.when(F.col("measure_type") == "TMAX", F.col("value"))) * F.lit(factor)).alias("max_temp_c"))


def station_precipitation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and month (yyyymm): total precipitation in tenths of mm, the
    number of days with a reported value and their share of the month's days.

    One row per station and day is assumed, as the readings promise; exact
    repeats count once.
    """
    reported = _measure(spark, base_dir, "PRCP").filter(F.col("value").isNotNull() & F.col("ymd").isNotNull())
    rows = distinct_on(reported, ["station_id", "ymd"])
    month = F.expr("ymd div 100").cast("int")
    first = F.try_to_date(F.format_string("%d01", month), "yyyyMMdd")
    days = F.dayofmonth(F.last_day(first)).alias("_days")
    per_month = rows.groupBy("station_id", month.alias("yyyymm"), days).agg(
        F.sum("value").cast("long").alias("total_tenths_mm"), F.count(F.lit(1)).alias("days_reported"))
    return per_month.select("station_id", "yyyymm", "total_tenths_mm", "days_reported",
                            (F.col("days_reported") / F.col("_days")).alias("reported_share"))


def station_daily_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest (TMIN) and highest (TMAX) temperature of each station for every day from its
    first to its last valid reading; days without one are filled along a straight line."""
    readings = read_table(spark, base_dir, "readings").filter(
        F.col("measure_type").isin("TMIN", "TMAX") & F.col("value").isNotNull() & F.col("qflag").isNull())
    day = F.try_to_date(F.format_string("%08d", "ymd"), "yyyyMMdd")
    valid = distinct_on(readings.select("station_id", "measure_type", day.alias("day"), "value").filter(F.col("day").isNotNull()),
                        ["station_id", "measure_type", "day"])
    return fill_days(valid, ["station_id", "measure_type"], "day", "value").select(
        "station_id", "measure_type", "day",
        F.when(F.col("filled"), F.round(F.col("value") / 10, 6)).otherwise(F.col("value") / 10).alias("temp_c"), "filled")
