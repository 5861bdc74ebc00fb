"""Per-hospital shards of a table.

A sharded table is a folder holding one ``hospital_id=<id>`` sub-folder per
hospital. Shards may store their columns in different orders or carry extra
columns; Parquet columns are matched by name, and the hospital id is taken
from the shard's location by Spark's partition discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_COLUMN = "hospital_id"


def write_site_shards(df: DataFrame, root: str, site_col: str = "hospitalid", mode: str = "errorifexists") -> None:
    """Write ``df`` as one shard folder per hospital into ``root``.

    ``mode`` is passed to the writer: 'errorifexists' for a new folder,
    'append' to add shards of further hospitals. Rows are range-partitioned
    on (hospital, row hash): small hospitals share a task and a large one is
    spread over several tasks and files instead of landing in one.
    """
    sited = df.withColumn(SITE_COLUMN, F.col(site_col).cast("int"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (sited.repartitionByRange(F.col(SITE_COLUMN), spread)
     .write.mode(mode).partitionBy(SITE_COLUMN).parquet(root))


def read_site_shards(spark: SparkSession, root: str, site_ids: list[int] | None = None,
                     merge_schema: bool = True) -> DataFrame:
    """Stack the shards under ``root``, optionally only those of ``site_ids``.

    With ids only the named shard folders are listed and read; the hospital
    id column still comes from the location (``basePath`` keeps it).
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower()).option("basePath", root)
    if site_ids is None:
        df = reader.parquet(root)
    else:
        if not site_ids:
            raise ValueError("site_ids is empty")
        df = reader.parquet(*[f"{root.rstrip('/')}/{SITE_COLUMN}={int(i)}" for i in site_ids])
    return df.withColumn(SITE_COLUMN, F.col(SITE_COLUMN).cast("int"))
