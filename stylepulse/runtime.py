"""Session settings and the shared folder jobs write to.

Jobs that persist tables (conformed facts, upserted tables, streaming sinks
and checkpoints, daily reports) write below one shared folder that every
executor can reach. It is taken from the session: ``stylepulse.warehouse.dir``
when set, else the cluster's ``spark.checkpoint.dir``. Nothing falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "stylepulse.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables; raises when the session names none."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"No shared folder: set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a path every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def dataset_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for tables derived from the exports at ``source_dir``.

    It is scoped by the source alone, so every later application finds the
    upserted tables, reports, models and stream checkpoints of earlier ones.
    """
    source = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_root(spark), "stylepulse", source, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared root (for one-off outputs)."""
    return "/".join([shared_root(spark), "stylepulse", "runs", uuid.uuid4().hex, *parts])
