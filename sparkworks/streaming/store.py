"""A table with one row per key, kept up to date by a stream's batches.

Each batch writes its own folder; a row's place in ``order`` decides which version of
a key wins, so neither the grouping into batches nor their order matters, and no
state has to be held between them. Compaction folds all batches into one table with
one row per key.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.sources.folders import matching, remove


class KeyedStore:
    """Rows of ``schema`` under ``path``, one per ``key``: the one with the greatest
    ``order`` tuple, or with the least if ``earliest``.

    A compacted table counts once Spark has marked it complete (its ``_SUCCESS``
    file). Until then readers use the table before it and all batches since, so a
    compaction that fails midway changes nothing. Folders that a compaction
    supersedes are removed if this object wrote them; others are ignored from then on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: Sequence[str],
                 earliest: bool = False):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.order, self.earliest = list(order), earliest
        self.columns = spark.createDataFrame([], schema).columns
        self._written: dict[str, int] = {}

    def _winners(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in self.columns if c != self.key]
        packed = F.struct(*self.order, *[c for c in columns if c not in self.order])
        best = (F.min if self.earliest else F.max)(packed).alias("_w")
        return rows.groupBy(self.key).agg(best).select(self.key, *[f"_w.{c}" for c in columns])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch; a batch that is replayed replaces its own folder."""
        folder = f"{self.path}/batches/batch_id={batch_id}"
        self._winners(rows).write.mode("overwrite").parquet(folder)
        self._written[folder] = batch_id

    def _compacted(self) -> tuple[int, str | None]:
        """The last batch in the newest complete table, and the table's folder."""
        done = [(int(re.search(r"/upto=(\d+)-\w+/_SUCCESS$", f)[1]), f.removesuffix("/_SUCCESS"))
                for f in matching(self.spark, f"{self.path}/compacted/upto=*/_SUCCESS")]
        return max(done, default=(-1, None))

    def _newer(self, upto: int) -> DataFrame | None:
        """Rows of the batches after ``upto``, with their batch_id."""
        if not matching(self.spark, f"{self.path}/batches/batch_id=*"):
            return None
        rows = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(f"{self.path}/batches")
        return rows.where(F.col("batch_id") > upto)

    def stored(self) -> DataFrame:
        """The rows of the newest compacted table, just as they are stored."""
        folder = self._compacted()[1]
        return (self.spark.read.schema(self.schema).parquet(folder) if folder
                else self.spark.createDataFrame([], self.schema))

    def read(self) -> DataFrame:
        """One row per key over everything stored."""
        newer = self._newer(self._compacted()[0])
        return self.stored() if newer is None else self._winners(self.stored().unionByName(newer.drop("batch_id")))

    def compact(self) -> None:
        """Fold the batches since the last compaction into a new table; without any, do nothing."""
        newer = self._newer(self._compacted()[0])
        last = newer.agg(F.max("batch_id")).first()[0] if newer is not None else None
        if last is None:
            return
        target = f"{self.path}/compacted/upto={last}-{uuid.uuid4().hex[:12]}"
        self.read().write.parquet(target)
        superseded = [f for f, batch in self._written.items() if batch <= last]
        self._written[target] = last
        for folder in superseded:
            remove(self.spark, folder)
            del self._written[folder]
