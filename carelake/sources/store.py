"""Versioned table writes and reuse of saved stages.

Every write goes to a fresh version folder ``<root>/<name>/v=<run id>``; a
version counts once Spark has written its ``_SUCCESS`` marker. Readers take the
newest completed version, so a rewrite replaces what readers see without
deleting earlier output, and a write interrupted half-way is never read.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.session import output_root

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def new_run_id() -> str:
    """Sortable, unique version name."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**9:09d}-" + uuid.uuid4().hex[:8]


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Path of the newest completed version of a table, or None."""
    base = table_location(spark, name)
    for version in reversed(list_dirs(spark, base)):
        if version.startswith("v=") and path_exists(spark, f"{base}/{version}/{SUCCESS_MARKER}"):
            return f"{base}/{version}"
    return None


def write_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                options: dict | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; returns its path."""
    spark = df.sparkSession
    path = f"{table_location(spark, name)}/v={new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, name: str, fmt: str = "parquet", options: dict | None = None, schema: str | None = None) -> DataFrame:
    """Newest completed version of a table written by :func:`write_table`."""
    path = latest_version(spark, name)
    if path is None:
        raise FileNotFoundError(f"no completed version of table {name!r}")
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the written rows.

    Reading back the written files also cuts the lineage of long plans.
    """
    path = write_table(df, name, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def stage_key(*parts) -> str:
    """Short stable key of a stage's inputs and parameters."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def read_or_build(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """Reuse the newest completed version of a saved stage, or build and save it.

    Returns the stage rows and whether they were rebuilt. A version without its
    completion marker (a write that was stopped) is ignored, so the stage is
    rebuilt from the sources rather than read half-written.
    """
    path = latest_version(spark, name)
    if path is not None:
        return spark.read.parquet(path), False
    path = write_table(build(), name)
    return spark.read.parquet(path), True
