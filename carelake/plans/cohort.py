"""Jobs building the labelled stay cohort.

Each job takes a session and the folder holding the source tables and returns
a DataFrame. Jobs that must persist their result write a new table version
under the output root and return the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.cohort import CATEGORY_COLUMNS, COHORT_COLUMNS, build_cohort
from carelake.operators.severity import attach_severity
from carelake.sources.store import read_or_build, stage_key, write_and_read
from carelake.sources.tables import load_table

#: Patient columns the cohort needs.
PATIENT_COLUMNS = [
    "patientunitstayid", "uniquepid", "patienthealthsystemstayid", "hospitalid", "unitvisitnumber", "age",
    "gender", "ethnicity", "admissionweight", "admissionheight", "hospitaladmitoffset",
    "hospitaldischargeoffset", "unitdischargeoffset", "hospitaldischargeyear", "unitadmitsource", "unittype",
    "unitstaytype", "unitdischargestatus", "unitdischargelocation",
]


def cohort(spark: SparkSession, source_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The stay cohort of a source folder (lazy)."""
    patient = load_table(spark, source_dir, "patient", PATIENT_COLUMNS)
    return build_cohort(patient, carry=carry)


def cohort_with_severity(spark: SparkSession, source_dir: str, carry: tuple[str, ...] = (),
                         absent=None) -> DataFrame:
    """Cohort stays with their 24 severity inputs (NULL, or ``absent``, when none)."""
    aps = load_table(spark, source_dir, "apache_aps_var")
    return attach_severity(cohort(spark, source_dir, carry), aps, absent=absent)


def stay_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the labelled stay cohort and write it as table ``stay_cohort``."""
    return write_and_read(cohort(spark, source_dir).select(*COHORT_COLUMNS), "stay_cohort")


def cohort_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays with the raw categorical columns used for encoding."""
    return cohort(spark, source_dir, carry=tuple(CATEGORY_COLUMNS))


def stage_restart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort as a saved stage: reused when a completed copy exists.

    The stage is keyed by its source folder; a copy whose write did not
    complete is never read, and the stage is rebuilt from the sources.
    """
    name = f"stages/stay_cohort/{stage_key(source_dir)}"
    rows, _ = read_or_build(spark, name, lambda: cohort(spark, source_dir).select(*COHORT_COLUMNS))
    return rows.select("corr_id", "hospital_id", "will_die", "length_of_stay")


def nonzero_stays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient stays whose unit discharge offset is not 0 (NULL offsets kept)."""
    patient = load_table(spark, source_dir, "patient", ["patientunitstayid", "hospitalid", "unitdischargeoffset"])
    return patient.filter(~F.col("unitdischargeoffset").eqNullSafe(0))


def attach_severity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct patient stay with one deterministic set of severity inputs."""
    stays = (load_table(spark, source_dir, "patient", ["patientunitstayid"])
             .filter(F.col("patientunitstayid").isNotNull()).distinct()
             .withColumnRenamed("patientunitstayid", "corr_id"))
    return attach_severity(stays, load_table(spark, source_dir, "apache_aps_var"))


# Reference SQL (DuckDB) of the cohort, used to test the Spark job.
STAY_COHORT_SQL = r"""
WITH kept AS (
  SELECT * FROM patient WHERE gender IS DISTINCT FROM 'Unknown'
), adm AS (
  SELECT patienthealthsystemstayid AS hsid,
         max(unitvisitnumber) AS visits_current_stay,
         max(CASE WHEN unitdischargestatus = 'Expired' OR unitdischargelocation = 'Death' THEN 1 ELSE 0 END) AS will_die,
         max(CASE WHEN unitstaytype = 'readmit' THEN unitvisitnumber END) AS last_readmit
  FROM kept GROUP BY 1
), first_stay AS (
  SELECT uniquepid, min(patientunitstayid) AS first_id FROM kept GROUP BY 1
), pat AS (
  SELECT f.uniquepid, CASE WHEN k.gender = 'Female' THEN 0 ELSE 1 END AS gender
  FROM first_stay f JOIN kept k ON k.patientunitstayid = f.first_id
), typed AS (
  SELECT k.*,
         CASE WHEN k.age = '> 89' THEN 90
              WHEN regexp_full_match(k.age, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(k.age) AS INTEGER) END AS age_years,
         CASE WHEN isnan(k.admissionweight) THEN NULL ELSE k.admissionweight END AS w,
         CASE WHEN isnan(k.admissionheight) THEN NULL ELSE k.admissionheight END / 100.0 AS h
  FROM kept k
)
SELECT t.patientunitstayid AS corr_id, t.uniquepid AS patient_id, t.patienthealthsystemstayid AS health_system_id,
       t.hospitalid AS hospital_id, t.unitvisitnumber AS visit_number, t.age_years AS age, p.gender,
       coalesce(t.ethnicity, 'Unknown') AS ethnicity, t.w AS weight, t.h AS height,
       CASE WHEN t.w / (t.h * t.h + 1e-6) > 200 THEN 0.0 ELSE t.w / (t.h * t.h + 1e-6) END AS bmi,
       abs(t.hospitaldischargeoffset / 60.0::DOUBLE) AS length_of_stay,
       abs(t.unitdischargeoffset / 60.0::DOUBLE) AS length_of_icu,
       round_even(abs(t.hospitaladmitoffset / 60.0::DOUBLE), 2) AS icu_admission_time,
       a.visits_current_stay,
       CASE WHEN t.unitvisitnumber < a.visits_current_stay THEN 1 ELSE 0 END AS will_return,
       a.will_die,
       CASE WHEN a.last_readmit > t.unitvisitnumber THEN 1 ELSE 0 END AS will_readmit,
       CASE WHEN abs(t.hospitaldischargeoffset / 60.0::DOUBLE) > 120 THEN 1 ELSE 0 END AS will_stay_long,
       CASE WHEN t.unitstaytype = 'readmit' THEN 1 ELSE 0 END AS unit_readmission,
       CASE WHEN t.unitdischargestatus = 'Alive' THEN 1 ELSE 0 END AS survive_current_icu
FROM typed t
JOIN adm a ON a.hsid = t.patienthealthsystemstayid
JOIN pat p ON p.uniquepid = t.uniquepid
WHERE t.age_years IS NOT NULL
"""

NONZERO_STAYS_SQL = """
SELECT patientunitstayid, hospitalid, unitdischargeoffset FROM patient
WHERE unitdischargeoffset IS DISTINCT FROM 0
"""

_SEVERITY_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "intubated", "vent", "dialysis", "eyes", "motor", "verbal", "meds", "urine", "wbc", "temperature",
    "respiratoryrate", "sodium", "heartrate", "meanbp", "ph", "hematocrit", "creatinine", "albumin", "pao2",
    "pco2", "bun", "glucose", "bilirubin", "fio2"])
_SEVERITY_SELECT = ", ".join(f"s.{c} AS aps_{c}" for c in [
    "intubated", "vent", "dialysis", "eyes", "motor", "verbal", "meds", "urine", "wbc", "temperature",
    "respiratoryrate", "sodium", "heartrate", "meanbp", "ph", "hematocrit", "creatinine", "albumin", "pao2",
    "pco2", "bun", "glucose", "bilirubin", "fio2"])

# Reference SQL (DuckDB): one severity row per stay, the lowest value tuple.
SEVERITY_PER_STAY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patientunitstayid ORDER BY {_SEVERITY_ORDER}) AS rn
  FROM apache_aps_var WHERE patientunitstayid IS NOT NULL) WHERE rn = 1
"""

ATTACH_SEVERITY_SQL = f"""
WITH stays AS (SELECT DISTINCT patientunitstayid FROM patient WHERE patientunitstayid IS NOT NULL),
sev AS ({SEVERITY_PER_STAY_SQL})
SELECT p.patientunitstayid AS corr_id, {_SEVERITY_SELECT}
FROM stays p LEFT JOIN sev s ON s.patientunitstayid = p.patientunitstayid
"""

STAGE_RESTART_SQL = f"""
WITH cohort AS ({STAY_COHORT_SQL})
SELECT corr_id, hospital_id, will_die, length_of_stay FROM cohort
"""
