"""Severity (APACHE) inputs attached to stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.schemas import SEVERITY_COLUMNS

SEVERITY_FEATURES = [f"aps_{c}" for c in SEVERITY_COLUMNS]
#: Treatment flags that are withheld from model features.
TREATMENT_FEATURES = ["aps_intubated", "aps_vent", "aps_dialysis"]


def severity_per_stay(aps: DataFrame) -> DataFrame:
    """One severity row per stay: the lowest value tuple (NULL lowest).

    Repeated rows of a stay are resolved deterministically, independent of
    file order. ``min(struct)`` aggregates partially before the shuffle.
    """
    best = F.min(F.struct(*[F.col(c) for c in SEVERITY_COLUMNS])).alias("_best")
    return (aps.filter(F.col("patientunitstayid").isNotNull())
            .groupBy("patientunitstayid").agg(best)
            .select(F.col("patientunitstayid").alias("corr_id"),
                    *[F.col("_best")[c].alias(f"aps_{c}") for c in SEVERITY_COLUMNS]))


def attach_severity(stays: DataFrame, aps: DataFrame, stay_col: str = "corr_id", absent=None) -> DataFrame:
    """Left-join the 24 ``aps_*`` values to ``stays``.

    A stay without a severity row gets ``absent`` (default NULL) in all 24
    columns; sentinel values such as -1 pass through unchanged.
    """
    sev = severity_per_stay(aps).withColumnRenamed("corr_id", "_sev_id")
    out = stays.join(sev, F.col(stay_col) == F.col("_sev_id"), "left").drop("_sev_id")
    if absent is not None:
        out = out.fillna(absent, subset=SEVERITY_FEATURES)
    return out
