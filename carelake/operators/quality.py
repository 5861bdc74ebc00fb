"""How many stays survive each selection step, and how complete the source columns are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.cohort import parse_age
from carelake.sources.schemas import SEVERITY_COLUMNS

#: Selection steps in their order; a stay must pass each one to reach the next.
ATTRITION_STEPS = ["source", "gender", "age", "severity", "events"]

#: Lowest and highest plausible values. Weights in kg, heights in cm; lengths of stay in minutes, with either sign.
RANGES: dict[str, tuple[float, float]] = {
    **{c: (0, float("inf")) for c in SEVERITY_COLUMNS}, "eyes": (1, 4), "motor": (1, 6), "verbal": (1, 5),
    "admissionweight": (20, 500), "admissionheight": (50, 250), "unitdischargeoffset": (60, 60_000), "hospitaldischargeoffset": (60, 300_000),
}
SIGNED_LENGTHS = ["unitdischargeoffset", "hospitaldischargeoffset"]
#: Values that stand for "not measured".
SENTINELS: dict[str, list[int]] = {
    **{c: [-1] for c in SEVERITY_COLUMNS}, "temperature": [-1, 0], "respiratoryrate": [-1, 0], "admissionweight": [0], "admissionheight": [0]}


def attrition(patient: DataFrame, severity_stays: DataFrame, event_stays: DataFrame) -> DataFrame:
    """``hospital_id, step, step_name, n_stays, n_admissions, n_patients, n_deaths`` for every hospital and step.

    ``severity_stays`` and ``event_stays`` hold the ``patientunitstayid`` of stays with severity inputs and with early
    events. Each stay gets the last step that it reaches; an admission or patient gets as far as its best stay in that hospital. So
    one pass counts all steps, without a distinct count for each.
    """
    flags = [severity_stays.select("patientunitstayid").distinct().withColumn("severity", F.lit(True)),
             event_stays.select("patientunitstayid").distinct().withColumn("events", F.lit(True))]
    stays = reduce(lambda a, b: a.join(b, "patientunitstayid", "left"), flags, patient)
    passes = [~F.col("gender").eqNullSafe("Unknown"), parse_age(F.col("age")).isNotNull(), F.col("severity").isNotNull(), F.col("events").isNotNull()]
    last = F.lit(1 + len(passes))
    for step, passed in reversed(list(enumerate(passes, 1))):
        last = F.when(~passed, F.lit(step)).otherwise(last)
    died = (F.col("unitdischargestatus").eqNullSafe("Expired")) | (F.col("unitdischargelocation").eqNullSafe("Death"))
    ids = {"n_stays": F.col("patientunitstayid"), "n_admissions": F.col("patienthealthsystemstayid"), "n_patients": F.col("uniquepid"),
           "n_deaths": F.when(died, F.col("patientunitstayid"))}
    counted = F.explode(F.array(*[F.struct(F.lit(name).alias("kind"), c.cast("string").alias("id")) for name, c in ids.items()])).alias("c")
    reached = (stays.select(F.col("hospitalid").alias("hospital_id"), last.alias("last"), counted)
               .groupBy("hospital_id", "c.kind", "c.id").agg(F.max("last").alias("last")).filter("id is not null"))
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name")) for i, name in enumerate(ATTRITION_STEPS, 1)])).alias("s")
    sums = reached.groupBy("hospital_id").agg(*[
        F.count_if((F.col("kind") == name) & (F.col("last") >= i)).alias(f"{name}_{i}") for name in ids for i in range(1, 1 + len(ATTRITION_STEPS))])

    def at_step(name: str) -> Column:
        return F.element_at(F.array(*[F.col(f"{name}_{i}") for i in range(1, 1 + len(ATTRITION_STEPS))]), F.col("s.step")).alias(name)

    return sums.select("*", steps).select("hospital_id", "s.step", "s.step_name", *[at_step(name) for name in ids])


def value_classes(column: str, sql_type: str) -> dict[str, Column]:
    """Whether a value is missing, stands for "not measured" or is out of range; at most one of them holds."""
    c = F.col(f"`{column}`")
    missing = c.isNull()
    if sql_type in ("double", "float"):
        missing = missing | F.isnan(c)
    elif sql_type == "string":
        missing = missing | (c == "")
    sentinel = c.isin(SENTINELS[column]) if column in SENTINELS else F.lit(False)
    outside = F.lit(False)
    if column in RANGES:
        low, high = RANGES[column]
        size = F.abs(c) if column in SIGNED_LENGTHS else c
        outside = (size < low) | (size > high)
    return {"null": missing, "sentinel": ~missing & sentinel, "out_of_range": ~missing & ~sentinel & outside}


def column_quality(table: DataFrame, name: str, sites: DataFrame) -> DataFrame:
    """Shares of unusable values in each column of a table, for every hospital.

    ``sites`` has ``patientunitstayid, hospital_id``, each stay once. Rows are first added up for each stay, so a busy stay or hospital
    doesn't send its rows to one task. Rows of other stays are left out; a hospital without rows has n = 0 and NULL shares.
    """
    counts = {f"{kind}:{c}": F.count_if(F.coalesce(hit, F.lit(False))) for c, t in table.dtypes for kind, hit in value_classes(c, t).items()}
    of_stay = table.groupBy(F.col("patientunitstayid").alias("_stay")).agg(F.count("*").alias("n"), *[x.alias(k) for k, x in counts.items()])
    of_site = (sites.join(of_stay, F.col("patientunitstayid") == F.col("_stay"), "left").groupBy("hospital_id")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.sum(f"`{k}`").alias(k) for k in counts]))
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), *[
        F.try_divide(F.col(f"`{kind}:{c}`").cast("double"), F.col("n")).alias(f"{kind}_share") for kind in ("null", "sentinel", "out_of_range")]) for c in table.columns]))
    return (of_site.select("hospital_id", F.lit(name).alias("table_name"), "n", rows.alias("r"))
            .select("hospital_id", "table_name", "r.column", "n", "r.null_share", "r.sentinel_share", "r.out_of_range_share"))
