"""Session settings and the shared work folder.

Jobs that must cut lineage, keep stream checkpoints or write intermediate
tables do so under the folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for: UTC, adaptive execution with skew
    handling, Arrow transfer for pandas steps and RocksDB stream state."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.ui.enabled": "false",
    }


def build_session(
    master: str = "local[*]",
    app: str = "tagstream",
    shuffle_partitions: int = 8,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session configured with :func:`session_conf`. ``driver_memory`` only
    takes effect when this call starts the JVM (local mode)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in session_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session. A local session without it
    gets a private folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tagstream-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
