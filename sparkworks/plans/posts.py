"""Jobs over the blog-post collection: word counts, inserts, change application,
reads by id and document sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.tables import apply_changes, insert_with_ids, only_new, read_records, version_history
from sparkworks.operators.text import key_terms, word_count
from sparkworks.session import scratch_dir
from sparkworks.sources.files import MICROS_FORMAT, read_documents, sink_documents, write_table
from sparkworks.sources.tables import read_table

# Unicode word frequencies over post content.
WORD_COUNT_UNICODE_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(content), '[^\p{L}\p{N}_]+')) AS word
      FROM posts WHERE content IS NOT NULL)
WHERE word <> '' GROUP BY word ORDER BY n, word
"""

# ASCII word frequencies over post content.
WORD_COUNT_ASCII_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(lower(regexp_replace(content, '[^A-Za-z0-9_]+', ' ', 'g')), ' ')) AS word
      FROM posts WHERE content IS NOT NULL)
WHERE word <> '' GROUP BY word ORDER BY n, word
"""


def word_count_unicode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over post content with Unicode-aware tokens."""
    return word_count(read_table(spark, base_dir, "posts", ["content"], spread=True), "content", "unicode")


def word_count_ascii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies over post content with ASCII word tokens."""
    return word_count(read_table(spark, base_dir, "posts", ["content"], spread=True), "content", "ascii")


# Posts after applying the change log: latest change per post wins, deletes remove.
POST_APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM post_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM c) WHERE rn = 1),
m AS (SELECT coalesce(p.post_id, w.post_id) AS post_id, p.author_id AS b_author, p.title AS b_title,
             p.content AS b_content, p.created_at, w.op, w.author_id, w.title, w.content, w.changed_at
      FROM posts p FULL OUTER JOIN w ON p.post_id = w.post_id)
SELECT post_id,
       CASE WHEN op IS NOT NULL THEN author_id ELSE b_author END AS author_id,
       CASE WHEN op IS NOT NULL THEN title ELSE b_title END AS title,
       CASE WHEN op IS NOT NULL THEN content ELSE b_content END AS content,
       CASE WHEN op IS NOT NULL THEN changed_at ELSE created_at END AS updated_at
FROM m WHERE op IS NULL OR op <> 'delete'
"""

# Every post of the current collection.
POST_READ_SQL = POST_APPLY_CHANGES_SQL

# Create requests with their generated ids.
POST_INSERT_WITH_IDS_SQL = """
SELECT post_id AS source_key, substr(sha256(post_id), 1, 24) AS new_id, author_id, title, content,
       created_at
FROM posts
"""

# Posts as documents under the index of their author.
POST_DOCUMENTS_SINK_SQL = """
SELECT author_id AS "index", post_id, author_id, title, content, created_at
FROM posts
"""

# Every version of every post with the time span in which it was valid.
POST_VERSION_HISTORY_SQL = """
WITH entries AS (
  SELECT post_id, 0 AS source, created_at AS valid_from, CAST(NULL AS BIGINT) AS change_id, 'upsert' AS op, author_id, title, content
  FROM posts
  UNION ALL
  SELECT post_id, 1, changed_at, change_id, op, author_id, title, content FROM (SELECT DISTINCT * FROM post_changes)
), spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY post_id ORDER BY source, valid_from, change_id) AS valid_to FROM entries
)
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY source, valid_from, change_id) AS INTEGER) AS version,
       author_id, title, content, valid_from, valid_to
FROM spans WHERE op = 'upsert'
"""

# The ten words of each post that are frequent in it and rare elsewhere.
POST_KEY_TERMS_SQL = r"""
WITH w AS (SELECT post_id, unnest(regexp_split_to_array(lower(content), '[^\p{L}\p{N}_]+')) AS term
           FROM posts WHERE content IS NOT NULL),
t AS (SELECT post_id, term, count(*) AS tf FROM w WHERE term <> '' GROUP BY post_id, term),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term),
s AS (SELECT *, round(tf * ln((SELECT count(DISTINCT post_id) FROM t) / df), 6) AS score FROM t JOIN d USING (term)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_id ORDER BY score DESC, term) AS INTEGER) AS rank FROM s)
SELECT post_id, rank, term, tf, df, score FROM r WHERE rank <= 10
"""

POST_FIELDS = ["author_id", "title", "content"]


def post_state(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Posts after applying the change log (lazy, not written); only those listed, given ``ids``."""
    base = read_records(read_table(spark, base_dir, "posts"), "post_id", ids)
    changes = read_records(read_table(spark, base_dir, "post_changes"), "post_id", ids)
    return apply_changes(base, changes, "post_id", ["changed_at", "change_id"], POST_FIELDS,
                         base_time="created_at")


def post_apply_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply upserts and deletes to the posts (latest change per post wins), write
    the new state as a table, and return it read back. Overwriting makes reruns
    and retried tasks leave the same table."""
    out = out_dir or scratch_dir(spark, "posts_state")
    write_table(post_state(spark, base_dir), out)
    return spark.read.parquet(out).select("post_id", "author_id", "title", "content", "updated_at")


def post_read(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Posts of the current collection by id (exact match), or all of them."""
    return post_state(spark, base_dir, ids).select(
        "post_id", "author_id", "title", "content", "updated_at")


def post_insert_with_ids(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Insert the posts as create requests into a collection with generated ids.

    The supplied post_id is only the source key; the new id is derived from it,
    so a retried insert yields the same ids. Returns the collection read back.
    """
    requests = read_table(spark, base_dir, "posts").select(
        F.col("post_id").alias("source_key"), "author_id", "title", "content", "created_at")
    created = insert_with_ids(requests, "source_key").select(
        "source_key", "new_id", "author_id", "title", "content", "created_at")
    out = target or scratch_dir(spark, "post_collection")
    write_table(only_new(spark, created, out, "new_id"), out, mode="append")
    return spark.read.parquet(out)


DOCUMENT_SCHEMA = ("post_id string, author_id string, title string, content string, "
                   "created_at timestamp, index string")


def post_documents_sink(spark: SparkSession, base_dir: str, index_col: str = "author_id",
                        target: str | None = None) -> DataFrame:
    """Append posts as JSON documents, one folder per ``index_col`` value, and read
    them back with the index each landed under."""
    out = target or scratch_dir(spark, "post_documents")
    posts = read_table(spark, base_dir, "posts").select("post_id", "author_id", "title", "content", "created_at")
    sink_documents(posts, out, index_col, spread_by="post_id", timestampFormat=MICROS_FORMAT)
    docs = read_documents(spark, out, DOCUMENT_SCHEMA, listing_tasks=2 * spark.sparkContext.defaultParallelism,
                          timestampFormat=MICROS_FORMAT)
    return docs.select("index", "post_id", "author_id", "title", "content", "created_at")


def post_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version that each post has had, with the time span in which it was valid."""
    return version_history(read_table(spark, base_dir, "posts"), read_table(spark, base_dir, "post_changes"), "post_id",
                           ["changed_at", "change_id"], POST_FIELDS, base_time="created_at")


def post_key_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most telling words of every post, where words common to all posts weigh little."""
    return key_terms(read_table(spark, base_dir, "posts", ["post_id", "content"], spread=True), "post_id", "content", k)
