"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage. The
library reads it from the session and never invents one.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "churnlift",
                  checkpoint_dir: str | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume: adaptive execution with
    partition coalescing and skew-join splitting, UTC session zone, Arrow
    transfer, and no web UI."""
    b = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_fallback_work_dir: str | None = None


def set_fallback_work_dir(path: str) -> None:
    """A work folder for sessions that name none, such as local test runs.

    Used only when the session has no ``spark.checkpoint.dir``; it then also
    becomes the session's checkpoint folder.
    """
    global _fallback_work_dir
    _fallback_work_dir = path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and _fallback_work_dir and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(_fallback_work_dir)
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach"
        )
    return d


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared work folder for one run's table."""
    return os.path.join(shared_dir(spark), f"{kind}-{uuid.uuid4().hex}")


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for distributed prefix sums: one per shuffle partition,
    at least eight."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(8, n)
