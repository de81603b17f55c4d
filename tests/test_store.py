import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkworks.streaming.store import KeyedStore

SCHEMA = "id string, at long, text string"
# Made-up versions of three rows, some arriving late or twice.
BATCHES = [[("a", 5, "a5"), ("b", 1, "b1"), ("a", 3, "a3")], [("a", 4, "late"), ("b", 2, "b2")],
           [], [("c", 1, None), ("b", 2, "b2"), ("a", 1, "first")]]


def contents(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("compact_after", [(), (0,), (1, 2), (0, 1, 2, 3)])
@pytest.mark.parametrize("earliest", [False, True])
def test_any_compaction_gives_the_same_rows(spark, compact_after, earliest):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), SCHEMA, "id", ["at"], earliest)
    assert contents(store.read()) == [] and contents(store.stored()) == []
    for i, rows in enumerate(BATCHES):
        store.add(spark.createDataFrame(rows, SCHEMA), i)
        if i in compact_after:
            store.compact()
    want = ([("a", 1, "first"), ("b", 1, "b1"), ("c", 1, None)] if earliest
            else [("a", 5, "a5"), ("b", 2, "b2"), ("c", 1, None)])
    assert contents(store.read()) == want
    store.compact()
    before = sorted(os.listdir(f"{store.path}/compacted"))
    store.compact()
    assert contents(store.stored()) == want and sorted(os.listdir(f"{store.path}/compacted")) == before
    assert len(before) == 1 and not [f for f in os.listdir(f"{store.path}/batches") if f.startswith("batch_id")]


def test_failed_compaction_leaves_all_rows(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = KeyedStore(spark, path, SCHEMA, "id", ["at"])
    store.add(spark.createDataFrame(BATCHES[0], SCHEMA), 0)
    store.compact()
    store.add(spark.createDataFrame(BATCHES[1], SCHEMA), 1)
    read = store.read
    broken = lambda: read().withColumn("text", F.when(F.col("id") == "b", F.raise_error(F.lit("stopped"))).otherwise("x"))
    monkeypatch.setattr(store, "read", broken)
    with pytest.raises(Exception, match="stopped"):
        store.compact()
    # Another process, which knows nothing of the folders written so far, goes on.
    again = KeyedStore(spark, path, SCHEMA, "id", ["at"])
    assert contents(again.read()) == [("a", 5, "a5"), ("b", 2, "b2")]
    again.add(spark.createDataFrame(BATCHES[3], SCHEMA), 2)
    again.compact()
    assert contents(again.stored()) == contents(again.read()) == [("a", 5, "a5"), ("b", 2, "b2"), ("c", 1, None)]
