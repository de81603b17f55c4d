"""Word frequencies over free text, and the words that tell texts apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkworks.functions.scalar import words_ascii, words_unicode
from sparkworks.session import scratch_dir


def word_count(df: DataFrame, col: str, tokenizer: str = "unicode") -> DataFrame:
    """Occurrences per token, ascending by count then word; empty tokens dropped.

    ``unicode`` lower-cases first and splits on anything but Unicode letters,
    numbers and underscore; ``ascii`` keeps only ASCII letters, digits and
    underscore. Counting is a partial-then-final aggregate, so frequent words
    are combined inside each task before the shuffle.
    """
    split = words_unicode if tokenizer == "unicode" else words_ascii
    words = (df.filter(F.col(col).isNotNull())
             .select(F.explode(split(F.col(col))).alias("word"))
             .filter(F.col("word") != ""))
    return (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").asc(), F.col("word").asc()))


def key_terms(df: DataFrame, key: str, col: str, k: int = 10, most_frequent: int = 10_000) -> DataFrame:
    """The ``k`` terms of each text with the greatest tf * ln(N / df): key, rank, term, tf, df, score.

    tf counts the term in the text, df the texts that hold it, N the texts with any
    term. Scores are rounded to 6 decimals and ties go to the lesser term.

    A term's df has to reach every text that holds it. Terms that make up more than
    one in ``most_frequent`` of all (text, term) pairs number fewer than that, so they
    are broadcast; the others are joined by term, none of them with many rows.
    """
    spark = df.sparkSession
    words = (df.where(F.col(col).isNotNull()).select(key, F.explode(words_unicode(F.col(col))).alias("term"))
             .where("term <> ''"))
    stored = scratch_dir(spark, "terms")
    words.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")).write.parquet(stored)
    pairs = spark.read.parquet(stored)
    n_pairs, n = pairs.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    holders = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    frequent = holders.where(F.col("df") * most_frequent > n_pairs)
    marked = pairs.join(F.broadcast(frequent), "term", "left")
    counted = marked.where("df IS NOT NULL").unionByName(
        marked.where("df IS NULL").drop("df").join(holders.where(F.col("df") * most_frequent <= n_pairs), "term"))
    scored = counted.withColumn("score", F.round(F.col("tf") * F.ln(F.lit(n) / F.col("df")), 6))
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.col("score").desc(), "term"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select(key, "rank", "term", "tf", "df", "score")
