"""Session settings and the shared work folder.

Every job computes in UTC: post times, invoice dates and day/hour buckets are
defined as UTC instants, so :func:`use_utc` pins the session time zone.

Streaming jobs need durable folders for checkpoints and the tables they keep.
They live under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). Only when a session has none (a laptop or a test)
is a fresh local folder taken, once per session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "pulsewire",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for these jobs.

    AQE re-plans joins and coalesces small shuffle partitions at run time and
    splits skewed join partitions; streaming state goes to RocksDB so that
    state larger than memory spills to local disk and is snapshotted to the
    checkpoint.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job's buckets assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If the
    session has none, a fresh local folder is created and registered, which is
    only suitable for single-machine runs.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="pulsewire-")
        log.warning("no %s set; using local folder %s", _CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/pulsewire-runs/{job}-{uuid.uuid4().hex[:12]}"
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    return path


def _file_system(spark: SparkSession, path: str):
    # The file system of a path (local, HDFS, object stores), and the path as Hadoop knows it.
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
