"""Picking documents by id without moving their texts, and sizing the batches that tasks get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids (8 bytes each) that are sent to every task at most; more are joined by a shuffle.
MOST_SENT = 500_000
#: Bytes of a batch of texts in a Python task. Without such a limit, ten thousand long texts come at once.
BATCH_BYTES = 4_000_000


def limit_batches(docs: DataFrame) -> None:
    """Let Python tasks of this session read texts in batches of about ``BATCH_BYTES``."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def pick(docs: DataFrame, ids: DataFrame, without: bool = False) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, or ``without`` those; NULL ids are in no list."""
    few = ids.limit(MOST_SENT + 1).count() <= MOST_SENT
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti" if without else "left_semi")
