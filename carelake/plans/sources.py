"""Jobs loading the sources and laying the cohort out per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.cohort import COHORT_COLUMNS
from carelake.plans.cohort import STAY_COHORT_SQL, cohort
from carelake.sources.ingest import ingest_sources
from carelake.sources.schemas import SOURCE_SCHEMAS
from carelake.sources.shards import read_site_shards
from carelake.sources.store import write_table


def ingest_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ingest of the six source tables with row, column and quarantine counts."""
    return ingest_sources(spark, source_dir)


def write_by_site_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cohort as one folder per hospital; per-hospital rows read back.

    Every run writes a new version of the table and readers take the newest
    completed one, so a rerun replaces the output rather than adding rows.
    Rows are range-partitioned on (hospital, stay): a hospital holding a large
    share of the stays is written by several tasks, not one.
    """
    rows = cohort(spark, source_dir).select(*COHORT_COLUMNS).repartitionByRange("hospital_id", "corr_id")
    back = read_site_shards(spark, write_table(rows, "cohort_by_site", partition_by=["hospital_id"]))
    return back.groupBy("hospital_id").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB) of the source jobs, used to test the Spark jobs.
INGEST_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, {len(cols)} AS columns, "
    f"count(*) FILTER (WHERE patientunitstayid IS NULL) AS quarantined, "
    f"count(*) FILTER (WHERE patientunitstayid IS NOT NULL) AS kept FROM {t}"
    for t, cols in SOURCE_SCHEMAS.items())

WRITE_BY_SITE_SQL = f"WITH cohort AS ({STAY_COHORT_SQL}) SELECT hospital_id, count(*) AS rows FROM cohort GROUP BY 1"
