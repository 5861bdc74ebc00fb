"""The labelled ICU-stay cohort.

One row per kept ICU stay, with cleaned demographics, body measures, durations
and eight outcome labels. The order of steps matters: stays of gender exactly
'Unknown' are removed first; the admission- and patient-level labels are then
computed over the remaining stays; only afterwards are stays without a usable
age removed, so such stays still shape their siblings' labels.

Admission and patient labels are computed as grouped aggregates joined back on
their key (partial aggregation before the shuffle) rather than as windows, so
a very large admission or patient is never sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Outcome columns derived for every stay.
OUTCOMES = [
    "length_of_stay", "length_of_icu", "will_return", "will_die", "will_readmit",
    "will_stay_long", "unit_readmission", "survive_current_icu",
]
#: Binary outcomes.
FLAG_OUTCOMES = OUTCOMES[2:]

COHORT_COLUMNS = [
    "corr_id", "patient_id", "health_system_id", "hospital_id", "visit_number", "age",
    "gender", "ethnicity", "weight", "height", "bmi", "length_of_stay", "length_of_icu",
    "icu_admission_time", "visits_current_stay", "will_return", "will_die", "will_readmit",
    "will_stay_long", "unit_readmission", "survive_current_icu",
]

#: Raw categorical columns carried for encoding when requested.
CATEGORY_COLUMNS = ["hospitaldischargeyear", "unitadmitsource", "unittype", "unitstaytype"]


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, 0 otherwise (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def parse_age(age: Column) -> Column:
    """'> 89' becomes 90, integer text is parsed, anything else is NULL."""
    return (F.when(age == "> 89", F.lit(90))
            .when(age.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(age).try_cast("int")))


def gender_filter(patient: DataFrame) -> DataFrame:
    """Remove stays whose gender is exactly 'Unknown'; NULL gender stays."""
    return patient.filter(~F.col("gender").eqNullSafe("Unknown"))


def admission_labels(stays: DataFrame) -> DataFrame:
    """Per admission: largest visit number, death flag, last readmit visit."""
    died = (F.col("unitdischargestatus") == "Expired") | (F.col("unitdischargelocation") == "Death")
    return stays.groupBy(F.col("patienthealthsystemstayid").alias("health_system_id")).agg(
        F.max("unitvisitnumber").alias("visits_current_stay"),
        F.max(flag(died)).alias("will_die"),
        F.max(F.when(F.col("unitstaytype") == "readmit", F.col("unitvisitnumber"))).alias("_last_readmit_visit"),
    )


def patient_gender(stays: DataFrame) -> DataFrame:
    """Per patient: 0 if the gender of the lowest-id stay is 'Female', else 1."""
    first = F.min(F.struct("patientunitstayid", "gender"))["gender"]
    return stays.groupBy(F.col("uniquepid").alias("patient_id")).agg(
        F.when(first == "Female", F.lit(0)).otherwise(F.lit(1)).alias("_patient_gender"))


def body_measures(weight: Column, height_cm: Column) -> tuple[Column, Column, Column]:
    """Weight (kg), height (m) and BMI; BMI above 200 is set to 0."""
    height = height_cm / 100.0
    bmi = weight / (height * height + 1e-6)
    return weight, height, F.when(bmi > 200, F.lit(0.0)).otherwise(bmi)


def build_cohort(patient: DataFrame, long_stay_hours: float = 120.0,
                 carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The labelled stay cohort from typed ``patient`` rows.

    ``carry`` names raw patient columns to keep next to the cohort columns
    (for example the categorical columns used by one-hot encoding).
    """
    stays = gender_filter(patient)
    labelled = (stays
                .join(admission_labels(stays), F.col("patienthealthsystemstayid") == F.col("health_system_id"), "left")
                .join(patient_gender(stays.select("uniquepid", "patientunitstayid", "gender")),
                      F.col("uniquepid") == F.col("patient_id"), "left")
                .withColumn("_age", parse_age(F.col("age")))
                .filter(F.col("_age").isNotNull()))
    weight, height, bmi = body_measures(F.col("admissionweight"), F.col("admissionheight"))
    visit = F.col("unitvisitnumber")
    los = F.abs(F.col("hospitaldischargeoffset") / 60.0)
    cols = [
        F.col("patientunitstayid").alias("corr_id"),
        F.col("uniquepid").alias("patient_id"),
        F.col("health_system_id"),
        F.col("hospitalid").alias("hospital_id"),
        visit.alias("visit_number"),
        F.col("_age").alias("age"),
        F.col("_patient_gender").cast("int").alias("gender"),
        F.coalesce(F.col("ethnicity"), F.lit("Unknown")).alias("ethnicity"),
        weight.alias("weight"),
        height.alias("height"),
        bmi.alias("bmi"),
        los.alias("length_of_stay"),
        F.abs(F.col("unitdischargeoffset") / 60.0).alias("length_of_icu"),
        F.bround(F.abs(F.col("hospitaladmitoffset") / 60.0), 2).alias("icu_admission_time"),
        F.col("visits_current_stay"),
        flag(visit < F.col("visits_current_stay")).alias("will_return"),
        F.coalesce(F.col("will_die"), F.lit(0)).alias("will_die"),
        flag(F.col("_last_readmit_visit") > visit).alias("will_readmit"),
        flag(los > long_stay_hours).alias("will_stay_long"),
        flag(F.col("unitstaytype") == "readmit").alias("unit_readmission"),
        flag(F.col("unitdischargestatus") == "Alive").alias("survive_current_icu"),
    ]
    cols += [F.col(c) for c in carry]
    return labelled.select(*cols)
