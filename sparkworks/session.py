"""Session helpers: shared scratch folders and recommended settings.

Jobs that write intermediate tables, stream checkpoints or sink output need a
folder every executor can reach. We take it from ``spark.checkpoint.dir`` (the
cluster's shared checkpoint location); when a session has none, from a
``_scratch`` folder under ``spark.sql.warehouse.dir``, the session's shared
table storage. A machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; jobs only read them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, else a scratch folder in
    its warehouse; an error if the session names neither."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            base = f"{warehouse.rstrip('/')}/_scratch"
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/sparkworks/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the session's shared checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
