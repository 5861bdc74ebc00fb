"""Typed ingest of the clinical source tables with a quarantine.

Each source table is read by its declared schema, columns taken by name and
cast, then written once as a typed table partitioned by a ``quarantined``
flag: rows without a stay id cannot be linked to any stay, so they are kept
aside in the ``quarantined=true`` folder instead of being dropped. Every
count of the report is taken from the written files, so the sources are
scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.schemas import SOURCE_SCHEMAS
from carelake.sources.store import write_table
from carelake.sources.tables import load_table

STAY_ID = "patientunitstayid"


def ingest_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Write the typed table with its quarantine flag; returns the written path."""
    typed = load_table(spark, source_dir, table, fmt=fmt)
    flagged = typed.withColumn("quarantined", F.col(STAY_ID).isNull())
    return write_table(flagged, f"sources/{table}", partition_by=["quarantined"])


def kept_rows(spark: SparkSession, path: str) -> DataFrame:
    """The linkable rows of an ingested table."""
    return spark.read.parquet(path).filter(~F.col("quarantined")).drop("quarantined")


def ingest_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                   tables: list[str] | None = None) -> DataFrame:
    """Ingest the source tables; one report row per table.

    rows counts every stored row (repeats included), columns the declared
    columns kept, quarantined the rows without a stay id, kept the rest.
    """
    reports = []
    for table in tables or list(SOURCE_SCHEMAS):
        path = ingest_table(spark, source_dir, table, fmt)
        counts = spark.read.parquet(path).groupBy().agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("quarantined")).alias("quarantined"))
        reports.append(counts.select(F.lit(table).alias("table_name"), "rows",
                                     F.lit(len(SOURCE_SCHEMAS[table])).alias("columns"), "quarantined",
                                     (F.col("rows") - F.col("quarantined")).alias("kept")))
    return reduce(DataFrame.unionByName, reports)
