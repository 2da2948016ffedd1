"""Session settings the jobs rely on.

Jobs never build their own session; they read what the cluster configured.
The checkpoint folder (``spark.checkpoint.dir``) must be shared storage: the
jobs cut lineage there and keep scratch files under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, taking ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; when the session names none, one under the warehouse.

    The warehouse folder holds the published tables, so on a cluster it is
    shared storage that every executor reaches.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/immunis-{purpose}-{uuid.uuid4().hex[:12]}"


# Session settings recommended for these jobs. Constraint propagation makes
# Catalyst's optimizer slow on the wide validation expression (seconds of
# planning per query, whatever the data size) and buys nothing here; adaptive
# execution coalesces small shuffle partitions, splits skewed ones and turns
# joins whose measured side is small into broadcasts. Feeds are many small files:
# by default Spark starts one task for each path that it lists, here a task lists many.
# Records are about twenty times as large in memory as in compressed files, so tasks get
# smaller shares than by default (128 MB of files, 64 MB of shuffled rows), with as many
# small files to a share as before.
RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
