"""Named corpus jobs over the tables of a folder, each taking (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkworks.llm import (
    capture_index, licences, packing, paragraphs, pieces, resampling, risk_rules, simhash, site_quality,
    toxicity, url_filter, voronoi)
from sparkworks.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def risk_controlled_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule metrics and verdict of every document, with cutoffs certified on the labels."""
    return risk_rules.apply_rules(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from WARC archives through their capture index."""
    return capture_index.archive_and_read_back(read_table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    return voronoi.top_k(read_table(spark, base_dir, "embeddings"))


def repeated_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraphs and passages of all documents that repeat one of an earlier document."""
    return paragraphs.all_repeats(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    return toxicity.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def site_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from its text and its source and language."""
    return site_quality.assess(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked to decode to its text."""
    return pieces.encode_texts(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence of every document that has one or lies below a licence file.

    A document's path is its source, its language and its id.
    """
    path = F.concat_ws("/", F.coalesce("source", F.lit("-")), F.coalesce("lang", F.lit("-")), "doc_id")
    found = licences.scan(read_table(spark, base_dir, "documents").select(path.alias("path"), "text"))
    last = lambda c: F.substring_index(c, "/", -1).cast("long")
    return found.select(last("path").alias("doc_id"), "licence", "similarity", "source",
                        last("licence_path").alias("licence_doc_id"), "path")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url judged by the rules for whole domains and parts of sites."""
    return url_filter.judge(read_table(spark, base_dir, "pages"), URL_RULES)


# Host with all its subdomains, start of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# Each page's url with the longest rule that fits; urls without one are allowed.
JUDGED_URLS_SQL = """
WITH r(h, p, v) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS x FROM pages),
u AS (SELECT page_id, translate(regexp_extract(x, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(x, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, host, path,
       (SELECT h || p FROM r WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
        ORDER BY length(h || p) DESC LIMIT 1) AS rule,
       coalesce((SELECT v FROM r WHERE (host = h OR ends_with(host, '.' || h)) AND starts_with(path, p)
                 ORDER BY length(h || p) DESC LIMIT 1), 'allow') AS verdict
FROM u
"""
