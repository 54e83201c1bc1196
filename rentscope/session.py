"""Session settings the library relies on, and where its jobs keep state."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings for a session that runs these jobs.  AQE re-plans shuffles at run time
# (coalesces small partitions, splits skewed ones); Arrow batches are kept small
# because one saved page can be large.  Streaming jobs keep every key they have
# seen (late rows count), so their state lives in RocksDB on local disk instead
# of executor memory, and only changed state is written at each checkpoint.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "rentscope", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and table versions.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, set once per session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's state")
    root = tempfile.mkdtemp(prefix="rentscope-state-")
    sc.setCheckpointDir(root)
    return root


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the checkpoint folder, which is set first where the session has none."""
    state_root(rows.sparkSession)
    return rows.checkpoint()
