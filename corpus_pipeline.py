"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, base_dir), works on all documents that the one before
kept, and returns those it keeps, with the same columns; the last returns the packed
pieces. Labels for the two classifiers come from ``<base_dir>/labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkworks.llm import packing, paragraphs, simhash, site_quality, toxicity
from sparkworks.llm.common import materialize
from sparkworks.llm.jobs import tokenizer_file
from sparkworks.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return site_quality.without_rejected(docs, read_table(spark, base_dir, "labels"))


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents predicted toxic."""
    return toxicity.without_toxic(docs, read_table(spark, base_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut paragraphs that repeat one of an earlier document."""
    return paragraphs.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("repeated paragraphs", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``, each written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
