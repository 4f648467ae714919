"""Spark session settings the analyses are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so dates never shift, ANSI so bad casts
# fail loudly, adaptive execution so shuffle sizes and skewed join
# partitions are re-planned at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Sizing for a large cluster reading the full order history. Input splits
# of 256 MB keep task counts manageable; the shuffle starts wide and
# adaptive execution coalesces it to about 256 MB per partition, so the
# one big shuffle (per-product sums) never spills into huge tasks while
# the many small ones (per day, month or name) shrink to a few tasks.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
}


def create_session(app_name: str = "tillroll", master: str | None = None,
                   conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Build (or reuse) a session with the settings above plus ``conf``.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``conf`` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, lineage cuts and scratch results go below it. The
    setting is read from the session, never invented here: a cluster job
    must not fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return folder.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder where catalog tables live; CSV exports go beside them."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
