from sparkworks.operators.text import word_count
from sparkworks.plans import posts, readings

from .sqlcheck import assert_same, duck


def test_readings_match_sql(spark, base, odd):
    for d in (base, odd):
        con = duck(d)
        assert_same(readings.station_min_temperature(spark, d), con, readings.STATION_MIN_TEMPERATURE_SQL)
        assert_same(readings.station_max_temperature(spark, d), con, readings.STATION_MAX_TEMPERATURE_SQL)
        assert_same(readings.station_record_highs(spark, d), con, readings.STATION_RECORD_HIGHS_SQL)
        assert_same(readings.station_temperature_range(spark, d), con, readings.STATION_TEMPERATURE_RANGE_SQL)
        assert_same(readings.station_precipitation_totals(spark, d), con,
                    readings.STATION_PRECIPITATION_TOTALS_SQL)


def test_word_counts_match_sql(spark, base):
    con = duck(base)
    assert_same(posts.word_count_unicode(spark, base), con, posts.WORD_COUNT_UNICODE_SQL, ordered=True)
    assert_same(posts.word_count_ascii(spark, base), con, posts.WORD_COUNT_ASCII_SQL, ordered=True)


def test_tokenizers_small_case(spark):
    df = spark.createDataFrame([("Été ça",), ("don't x² — A_b",), (None,)], "t string")
    uni = {r.word: r.n for r in word_count(df, "t", "unicode").collect()}
    assert uni == {"été": 1, "ça": 1, "don": 1, "t": 1, "x²": 1, "a_b": 1}
    asc = {r.word: r.n for r in word_count(df, "t", "ascii").collect()}
    assert asc == {"t": 2, "a": 1, "don": 1, "x": 1, "a_b": 1}
