"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution with skew
# handling, Arrow transfer for the few Python steps. A scan task reads 32 MB,
# whose records fit in memory when grouped. Shuffle partitions aim at about
# 256 MB each: set spark.sql.shuffle.partitions high enough for the largest
# shuffle (input bytes / 256 MB) and let adaptive execution coalesce the small
# ones and split skewed ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for k, v in DEFAULT_CONF.items():
        spark.conf.set(k, v)
    return spark


def get_session(master: str | None = None, app: str = "rxlake", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings above (plus ``conf``)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for k, v in {**DEFAULT_CONF, **quiet, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables and stream checkpoints below it, so
    they survive the loss of an executor. Raises when the setting is absent:
    a machine-local fallback would break on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
