"""Session settings and shared scratch locations.

Jobs that write intermediate tables, checkpoints or sink output place them
under the folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job assumes: UTC wall clock and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none, because a job that
    checkpoints or lands tables must not guess a location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the checkpoint root for ``name``."""
    return f"{checkpoint_root(spark)}/riverbed/{name}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all windows are aligned in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
