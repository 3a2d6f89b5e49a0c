"""Spark session defaults and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session time zone is pinned to UTC so timestamps
    render the same everywhere.  On a cluster leave ``master`` unset and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Streams remember every ticket product; RocksDB keeps them on disk instead of in the executors' memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without it gets a
    fresh private folder (as in tests); a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if current is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
            spark.conf.set(CHECKPOINT_CONF, configured)
            sc.setCheckpointDir(configured)
        else:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return configured or os.path.dirname(sc.getCheckpointDir())


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/tillroll/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for a job's outputs, so a rerun with the same key overwrites them."""
    return f"{shared_dir(spark).rstrip('/')}/tillroll/{job}/{key}"
