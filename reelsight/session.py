"""Session construction and shared working folders.

Jobs that write intermediate tables (warehouse layers, stream state, serving
snapshots) put them under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Only when that setting is absent
(a laptop or a test run) do we pick a fresh local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reelsight", extra: dict | None = None) -> SparkSession:
    """A session tuned for the library: adaptive execution on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Live counters keep all-time per-user state; RocksDB keeps it off-heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up if unset.

    On a cluster this setting must point at shared storage; it is read, never
    overridden, and a cluster session without it is refused.  Only a local
    session without it gets a private folder, registered as the checkpoint
    directory so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage: jobs write "
                               "intermediate tables and stream state there")
        # A single-machine session: a private local folder is safe here.
        root = tempfile.mkdtemp(prefix="reelsight-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif not spark.sparkContext.getCheckpointDir():
        # Named only in the SQL conf: register the same folder for checkpoint().
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, on whatever file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/reelsight/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def unique_database(spark: SparkSession, prefix: str, location: str) -> str:
    """Create a catalog namespace for one run, stored under ``location``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
