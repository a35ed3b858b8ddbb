"""Session settings the jobs rely on, applied to a session the caller owns.

Jobs never create their own session; they receive one.  They need the session
zone to be UTC only for display functions that go through it (the helpers in
``mercato.functions`` are zone-free), adaptive execution for runtime join and
skew decisions, and a reliable checkpoint folder for lineage cuts.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

STORE_ROOT_CONF = "spark.mercato.store.root"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options above on ``spark`` (all are session-scoped)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's reliable checkpoint folder, as the session names it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to.

    The session's own setting always wins.  Only where none is set is a
    folder under the table store root (shared storage on a cluster) used.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    target = fallback or os.path.join(store_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return target


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder as a table and read back.

    It cuts the lineage as ``checkpoint()`` does, takes less room, and Spark
    knows the table's true size: the sizes it estimates for checkpointed joins
    multiply from round to round.  Like checkpoints, these tables are scratch
    that the owner of the folder clears.  Once the table is written, Spark drops
    the shuffle files behind it, so they take no disk while later steps run.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.mercato.store.root`` or the warehouse dir."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "mercato")


def dataset_store_root(spark: SparkSession, data_dir: str) -> str:
    """Store folder for the tables derived from the raw folder ``data_dir``.

    Each input folder gets its own namespace, so warehouses built from
    different inputs never mix.
    """
    norm = os.path.normpath(data_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return os.path.join(store_root(spark), f"{os.path.basename(norm)}-{tag}")
