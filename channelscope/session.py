"""Spark session settings and shared storage locations for the channel jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers with their own session keep theirs.
# Shuffles start wide and adaptive execution merges them to about 128 MB per
# task, splits skewed join partitions, and turns small joins into broadcasts;
# the streams keep their state (every comment id seen, each video's first
# month) in RocksDB rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "channelscope", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    This is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). A session that runs on one machine may
    leave it unset and then uses its table warehouse.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a location all executors can reach"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A folder under the shared root for ``job``, one per input location."""
    path = f"{shared_root(spark)}/channelscope/{job}"
    if source is not None:
        path += "/" + hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return path


def run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder that no run of ``job`` has used before, so tables of earlier runs stay readable."""
    return f"{job_dir(spark, job, source)}/{uuid.uuid4().hex}"
