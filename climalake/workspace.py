"""Session settings and the shared folder that jobs write their tables into.

Jobs never invent a machine-local temporary folder: on a cluster every
executor must see the same storage, so the root is the checkpoint directory the
cluster names in ``spark.checkpoint.dir`` (or one set on the SparkContext).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Observations take a few bytes a row: a default slice of 128 MB holds some 25 million of them,
    # and a task keeps the groups of its whole slice in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Long texts make large batches, which Python and the JVM each hold a copy of.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (adaptive execution, UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach.")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run of a job."""
    return "{0}/climalake/{1}-{2}".format(shared_root(spark), purpose, uuid.uuid4().hex[:12])
