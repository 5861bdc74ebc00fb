"""Session construction and shared-storage locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Spark conf key naming the folder where jobs write their tables.
OUTPUT_ROOT_CONF = "spark.carelake.output.root"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "carelake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster ``master`` is left to ``spark-submit``; locally it defaults to
    all cores. Shuffle partitions default to twice the core count locally; on a
    cluster set ``spark.sql.shuffle.partitions`` for the data size and let
    adaptive execution coalesce small partitions and split skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    cores = os.cpu_count() or 4
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions or 2 * cores),
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write.

    Uses ``spark.carelake.output.root`` when set; otherwise a ``carelake`` folder in
    the cluster's shared checkpoint folder (``spark.checkpoint.dir``); otherwise, in
    local mode only, one in the SQL warehouse folder. On a cluster that folder may not be shared.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/carelake"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/carelake"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable.

    The cluster's shared checkpoint folder is used when it is configured;
    only when none is set does this name one under :func:`output_root`.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(shared or output_root(spark) + "/_checkpoints")


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return it with a short plan.

    Used between stages of iterative or multi-pass jobs, so later steps are
    neither re-planned over a deep lineage nor recomputed from the sources
    when an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
