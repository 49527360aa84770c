"""Spark session construction and the shared scratch folder.

Every job in this package is a plan of built-in DataFrame operations, so the
session settings below are what decide how it scales:

* Adaptive query execution re-plans at stage boundaries: it coalesces small
  shuffle partitions, turns a sort-merge join into a broadcast join when the
  measured side is small, and splits skewed partitions of a join.
* ``spark.sql.shuffle.partitions`` is the upper bound AQE coalesces from; on a
  large cluster it should be a few times the core count, with
  ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` setting the target size.
* The session time zone is UTC so that zone-less timestamps round-trip and
  date arithmetic never meets a daylight-saving gap.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    # Listing a table with many partition folders runs as a Spark job; one
    # task per folder (the default allows 10,000) costs more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    app_name: str = "lakeshift",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs write their intermediate tables (staging copies, run folders) below
    this folder, never to a machine-local temporary directory. The setting is
    read from the session; only a local-mode session without one gets a fresh
    temporary folder, which is what tests run with.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            master = spark.sparkContext.master or ""
            if not master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
                )
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")
