"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins
# from measured sizes, splits skewed partitions and coalesces small ones;
# streaming state lives in RocksDB (spills to local disk, incremental
# changelog checkpoints) rather than on the JVM heap. Capturing the Python
# call site of every column expression (for error messages) costs extra JVM
# round trips per call, which adds seconds to building the larger plans here.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "shoplake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables, lake folders or streaming
    checkpoints put them here. On a cluster the setting must name a shared
    file system. Only when it is unset and the session runs in local mode
    (tests, a laptop) is a fresh local folder created and set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="shoplake-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/shoplake-runs/{label}-{uuid.uuid4().hex[:12]}"
