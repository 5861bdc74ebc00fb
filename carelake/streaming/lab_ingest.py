"""Incremental ingest of lab results into a lab table.

Lab files land in a folder as they arrive. A Structured Streaming query reads
new files, drops exact resent rows and appends the rest to the lab table.
Exactly-once across restarts comes from Spark: the query's checkpoint records
which files each micro-batch read and the deduplication state, and the file
sink commits a batch's files in its own log, so a batch replayed after a
crash neither loses nor doubles rows. Readers of the table go through that
log (``spark.read.parquet`` on the table folder), so files of an unfinished
batch are never read.

Rows equal in every column are copies; rows that share ``labid`` but differ
elsewhere are all kept. Resent copies can arrive days apart, so the
deduplication state holds every distinct row seen. The RocksDB state store (``rocksdb``, on by
default) keeps it on local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: Columns of the lab table kept by the ingest, with their types.
LAB_STREAM_SCHEMA = [
    ("labid", "BIGINT"), ("patientunitstayid", "BIGINT"), ("labresultoffset", "INT"),
    ("labname", "STRING"), ("labresulttext", "STRING"), ("labresultrevisedoffset", "INT"),
]

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def lab_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the lab files landing in ``landing_dir``.

    Files may carry further columns in any order; the kept columns are
    selected by name and cast.
    """
    reader = spark.readStream.format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.schema(", ".join(f"{n} {t}" for n, t in LAB_STREAM_SCHEMA)).load(landing_dir)
    return raw.select(*[F.col(n).cast(t.lower()).alias(n) for n, t in LAB_STREAM_SCHEMA])


def start_lab_ingest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     rocksdb: bool = True) -> StreamingQuery:
    """Start the ingest query; ``available_now`` processes the landed files and stops."""
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = lab_stream(spark, landing_dir, max_files_per_trigger)
    deduped = rows.dropDuplicates([n for n, _ in LAB_STREAM_SCHEMA])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", target_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, rocksdb: bool = True) -> None:
    """Ingest every file landed so far, then stop (a restartable batch run)."""
    query = start_lab_ingest(spark, landing_dir, target_dir, checkpoint_dir, max_files_per_trigger,
                             available_now=True, rocksdb=rocksdb)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def lab_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested lab table (committed batches only)."""
    return spark.read.parquet(target_dir)
