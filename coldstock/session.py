"""Session helpers: recommended settings and the shared scratch area."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the plans rely on for runtime re-planning: AQE turns the
# file-level joins into broadcasts when their measured size is small, splits
# skewed shuffle partitions, and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def builder(master: str | None = None, app: str = "coldstock") -> SparkSession.Builder:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.ui.enabled", "false")


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder, then to the SQL warehouse
    folder, both of which a cluster places on shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared scratch folder if none is set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{scratch_root(spark)}/checkpoints")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch area for one job's outputs."""
    return f"{scratch_root(spark)}/coldstock-runs/{name}-{uuid.uuid4().hex[:12]}"
