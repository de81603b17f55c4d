"""Keyed collections: inserts with generated ids, bulk upserts and deletes, reads by id.

The built-in file tables have no MERGE, so a change set is applied as a join of
the current state with the winning change per key and written as a new
version; reruns overwrite that version with identical content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.operators.relational import distinct_on, latest_per_key
from sparkworks.sources.folders import matching


def generated_id(source_key, digits: int = 24):
    """Deterministic lower-case hex id from a source key (SHA-256 prefix), so a
    retried insert produces the same ids."""
    return F.substring(F.sha2(F.col(source_key).cast("string"), 256), 1, digits)


def insert_with_ids(requests: DataFrame, source_key: str, id_col: str = "new_id") -> DataFrame:
    """Create requests with generated ids; any id the caller supplied is ignored."""
    return requests.withColumn(id_col, generated_id(source_key))


def only_new(spark: SparkSession, rows: DataFrame, target: str, key: str) -> DataFrame:
    """Rows whose ``key`` the Parquet table at ``target`` does not hold yet.

    Appending only these makes an insert idempotent: rerunning a job that
    already wrote (after a driver restart, say) adds nothing twice.
    """
    if not matching(spark, f"{target}/*.parquet"):
        return rows
    return rows.join(spark.read.parquet(target).select(key), key, "left_anti")


def apply_changes(base: DataFrame, changes: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                  base_time: str, op_col: str = "op", change_id: str | None = None,
                  time_out: str = "updated_at") -> DataFrame:
    """State after applying upserts and deletes; the latest change per key wins.

    ``order`` ranks a key's changes (greatest wins). An upsert replaces or
    creates the row with its ``fields`` (nulls included) and stamps ``time_out``
    with the change's first ``order`` column; a delete removes it; keys without
    changes keep their row and ``base_time``. Exact repeats of a change
    (same ``change_id``) count once.
    """
    order = list(order)
    fields = list(fields)
    if change_id:
        changes = distinct_on(changes, [change_id])
    win = latest_per_key(changes, [key], order, [op_col, *fields])
    w = win.select(F.col(key), *[F.col(c).alias(f"_w_{c}") for c in [*order, op_col, *fields]])
    b = base.select(key, *fields, F.col(base_time).alias("_b_time"), F.lit(True).alias("_in_base"))
    merged = b.join(w, key, "full_outer")
    changed = F.col(f"_w_{op_col}").isNotNull()
    kept = merged.filter(~changed | (F.col(f"_w_{op_col}") != "delete"))
    return kept.select(
        key,
        *[F.when(changed, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in fields],
        F.when(changed, F.col(f"_w_{order[0]}")).otherwise(F.col("_b_time")).alias(time_out))


def version_history(base: DataFrame, changes: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                    base_time: str, op_col: str = "op") -> DataFrame:
    """Every version of every key: key, version, ``fields``, valid_from and valid_to.

    A key's row in ``base`` comes first, then its changes by ``order``, whose first
    column is the time and whose last tells exact repeats apart. Each upsert starts a
    version, and the next entry, a delete included, ends it (null: still valid).
    """
    time, *rest = order
    distinct = distinct_on(changes, [rest[-1] if rest else time])
    first = base.select(key, F.lit(False).alias("_change"), F.col(base_time).alias("valid_from"),
                        *[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in rest], F.lit("upsert").alias(op_col), *fields)
    entries = first.union(distinct.select(key, F.lit(True), time, *rest, op_col, *fields))
    in_order = Window.partitionBy(key).orderBy("_change", "valid_from", *rest)
    upserts = F.sum((F.col(op_col) != "delete").cast("int")).over(in_order)
    spans = entries.withColumns({"valid_to": F.lead("valid_from").over(in_order), "version": upserts})
    return spans.where(F.col(op_col) != "delete").select(
        key, F.col("version").cast("int"), *fields, "valid_from", "valid_to")


def read_records(state: DataFrame, key: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Rows for the listed ids (unknown ids give nothing, repeats one row), or all rows.

    The id list lives on the driver already, so broadcasting it is bounded by
    its length; the state is filtered map-side with no shuffle.
    """
    if ids is None:
        return state
    spark: SparkSession = state.sparkSession
    wanted = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], f"{key} string")
    return state.join(F.broadcast(wanted), key, "left_semi")
