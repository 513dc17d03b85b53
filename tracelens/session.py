"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion by measured size).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Makes Spark delete a query's shuffle files as soon as the query ends.
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tracelens", driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh local folder is
    created and registered, so later calls agree on it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="tracelens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in a fresh work folder and return what is read back.

    Nothing reads the write's shuffle files again, so they are dropped when it ends: a
    job of many steps needs disk for its tables and its largest step, not for all steps.
    """
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(DROP_SHUFFLE_FILES, "false")
    conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLE_FILES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
