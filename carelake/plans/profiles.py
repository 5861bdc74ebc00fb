"""Jobs profiling and comparing hospitals, admissions and patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import profiles as prof
from carelake.operators.cohort import COHORT_COLUMNS, OUTCOMES
from carelake.plans.cohort import STAY_COHORT_SQL, cohort, cohort_with_severity, SEVERITY_PER_STAY_SQL
from carelake.sources.store import write_and_read
from carelake.sources.tables import load_table


def site_population_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stays and patients per hospital of the patient table."""
    return prof.site_population(load_table(spark, source_dir, "patient", ["patientunitstayid", "uniquepid", "hospitalid"]))


def site_moments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital and measure: mean and sample spread over cohort stays."""
    return prof.site_moments(cohort(spark, source_dir))


def site_ethnicity_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital: share of cohort stays in each of six ethnicity groups."""
    return prof.site_ethnicity_mix(cohort(spark, source_dir))


def site_severity_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital and severity input: mean and deviation without sentinels."""
    return prof.site_severity_stats(cohort_with_severity(spark, source_dir))


def site_missingness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital and severity input: share of stays missing or not measured."""
    return prof.site_missingness(cohort_with_severity(spark, source_dir))


def hospital_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide statistics row per hospital plus a total row, written as a table."""
    return write_and_read(prof.hospital_profile(cohort_with_severity(spark, source_dir)), "hospital_profile")


def between_site_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread across hospitals of each hospital-level mean."""
    return prof.between_site_stats(prof.site_moments(cohort(spark, source_dir)))


def admission_visit_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital: mean and deviation of ICU visits per admission."""
    return prof.admission_visit_stats(cohort(spark, source_dir))


def patient_outcome_means_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each outcome over every patient's cohort stays."""
    return prof.patient_outcome_means(cohort(spark, source_dir))


def hospital_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, death and readmission rates and mean stay of hospitals with more than ten stays."""
    return prof.hospital_comparison(cohort(spark, source_dir))


def min_site_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays of hospitals with at least ten cohort stays."""
    return prof.min_site_size(cohort(spark, source_dir), 10)


def pick_sites_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient stays of the eight smallest hospitals."""
    return prof.pick_sites(load_table(spark, source_dir, "patient", ["patientunitstayid", "hospitalid"]), 8, False)


def first_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All cohort stays of the first 2000 patients by lowest stay id."""
    return prof.first_patients(cohort(spark, source_dir), 2000).select("corr_id", "patient_id")


def patient_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit list of the first fifty patients' stays, lengths and labels, in order."""
    from carelake.operators.ranking import running_totals

    stays = prof.first_patients(cohort(spark, source_dir), 50)
    ordered = running_totals(stays, ["patient_id", "health_system_id", "visit_number", "corr_id"], position_col="seq")
    return ordered.select(F.col("seq").cast("int"), "patient_id", "health_system_id", "visit_number", "corr_id",
                          "length_of_stay", "length_of_icu", "will_return", "will_die", "will_readmit")


def value_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins of ICU length of stay."""
    return prof.histogram(cohort(spark, source_dir), "length_of_icu", 10)


def column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, sum, distinct count and NULL count of every cohort column."""
    return prof.column_profile(cohort(spark, source_dir).select(*COHORT_COLUMNS))


def drop_constant_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-label cohort columns with their distinct counts; fewer than two are dropped."""
    skip = {"corr_id", "patient_id", *OUTCOMES}
    cols = [c for c in COHORT_COLUMNS if c not in skip]
    p = prof.column_profile(cohort(spark, source_dir).select(*cols))
    return p.select("column", "distinct_values", (F.col("distinct_values") >= 2).alias("kept"))


def attach_site_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort stays with their hospital's profile statistics as extra columns."""
    stays = cohort_with_severity(spark, source_dir)
    return prof.attach_site_profile(stays.select(*COHORT_COLUMNS), prof.hospital_profile(stays))


# Reference SQL (DuckDB) for the profile jobs, over the cohort SQL.
_WITH_COHORT = f"WITH cohort AS ({STAY_COHORT_SQL})\n"

SITE_POPULATION_SQL = """
SELECT hospitalid AS hospital_id, count(DISTINCT patientunitstayid) AS n_stays, count(DISTINCT uniquepid) AS n_patients
FROM patient WHERE hospitalid IS NOT NULL GROUP BY 1
"""


def _moment_sql(m: str) -> str:
    v = f"NULLIF(CAST({m} AS DOUBLE), 0)" if m in prof.ZERO_MISSING_MEASURES else f"CAST({m} AS DOUBLE)"
    var = "NULL" if m == "gender" else f"var_samp({v})"
    std = "NULL" if m == "gender" else f"stddev_samp({v})"
    return (f"SELECT hospital_id, '{m}' AS measure, count({v}) AS n, avg({v}) AS mean, "
            f"{var} AS var, {std} AS std FROM cohort GROUP BY hospital_id")


SITE_MOMENTS_SQL = _WITH_COHORT + "\nUNION ALL\n".join(_moment_sql(m) for m in prof.MOMENT_MEASURES)

BETWEEN_SITE_STATS_SQL = (_WITH_COHORT + ", moments AS (" + "\nUNION ALL\n".join(_moment_sql(m) for m in prof.MOMENT_MEASURES)
                          + ")\nSELECT measure, count(*) AS n_sites, avg(mean) AS mean, var_samp(mean) AS var, "
                            "stddev_samp(mean) AS std FROM moments WHERE mean IS NOT NULL GROUP BY measure")

SITE_ETHNICITY_MIX_SQL = _WITH_COHORT + """, g AS (
  SELECT hospital_id, CASE WHEN ethnicity IS NULL OR ethnicity IN ('Other/Unknown', 'Unknown') THEN 'Unknown'
    WHEN ethnicity IN ('Caucasian', 'African American', 'Hispanic', 'Asian', 'Native American') THEN ethnicity END AS grp
  FROM cohort),
groups AS (SELECT unnest(['Caucasian', 'African American', 'Hispanic', 'Asian', 'Native American', 'Unknown']) AS ethnic_group)
SELECT h.hospital_id, groups.ethnic_group,
       avg(CASE WHEN g.grp = groups.ethnic_group THEN 1.0 ELSE 0.0 END) AS share
FROM (SELECT DISTINCT hospital_id FROM cohort) h, groups JOIN g ON g.hospital_id = h.hospital_id
GROUP BY 1, 2
"""

_SEV = ["intubated", "vent", "dialysis", "eyes", "motor", "verbal", "meds", "urine", "wbc", "temperature",
        "respiratoryrate", "sodium", "heartrate", "meanbp", "ph", "hematocrit", "creatinine", "albumin", "pao2",
        "pco2", "bun", "glucose", "bilirubin", "fio2"]
_WITH_STAYS = _WITH_COHORT + f""", sev AS ({SEVERITY_PER_STAY_SQL}),
stays AS (SELECT c.*, {", ".join(f"s.{c} AS aps_{c}" for c in _SEV)}
          FROM cohort c LEFT JOIN sev s ON s.patientunitstayid = c.corr_id)
"""


def _sev_value(v: str) -> str:
    cond = f"aps_{v} <> -1" + (f" AND aps_{v} <> 0" if v in prof.ZERO_SENTINEL_SEVERITY else "")
    return f"CASE WHEN {cond} THEN aps_{v} END"


SITE_SEVERITY_STATS_SQL = _WITH_STAYS + "\nUNION ALL\n".join(
    f"SELECT hospital_id, '{v}' AS variable, count({_sev_value(v)}) AS n, avg({_sev_value(v)}) AS mean, "
    f"stddev_samp({_sev_value(v)}) AS std FROM stays GROUP BY hospital_id" for v in _SEV)

SITE_MISSINGNESS_SQL = _WITH_STAYS + "\nUNION ALL\n".join(
    f"SELECT hospital_id, '{v}' AS variable, avg(CASE WHEN aps_{v} IS NULL OR aps_{v} = -1 THEN 1.0 ELSE 0.0 END) "
    f"AS missing_share FROM stays GROUP BY hospital_id" for v in _SEV)

ADMISSION_VISIT_STATS_SQL = _WITH_COHORT + """, firsts AS (
  SELECT health_system_id, min(corr_id) AS first_id, max(visits_current_stay) AS visits FROM cohort GROUP BY 1),
adm AS (SELECT f.health_system_id, c.hospital_id, f.visits FROM firsts f JOIN cohort c ON c.corr_id = f.first_id)
SELECT hospital_id, count(*) AS n_admissions, avg(visits) AS mean_visits, stddev_samp(visits) AS std_visits
FROM adm GROUP BY 1
"""

PATIENT_OUTCOME_MEANS_SQL = _WITH_COHORT + "SELECT patient_id, count(*) AS n_stays, " + ", ".join(
    f"avg(CAST({o} AS DOUBLE)) AS {o}" for o in OUTCOMES) + " FROM cohort GROUP BY 1"

HOSPITAL_COMPARISON_SQL = _WITH_COHORT + """, per AS (
  SELECT hospital_id, count(*) AS n_stays, avg(will_die) AS death_rate, avg(will_readmit) AS readmit_rate,
         avg(length_of_stay) AS mean_length_of_stay FROM cohort GROUP BY 1 HAVING count(*) > 10)
SELECT *, CAST(row_number() OVER (ORDER BY n_stays DESC, hospital_id) AS INTEGER) AS rank FROM per
"""

MIN_SITE_SIZE_SQL = _WITH_COHORT + """, sizes AS (SELECT hospital_id, count(*) AS site_stays FROM cohort GROUP BY 1)
SELECT c.corr_id, c.hospital_id, s.site_stays FROM cohort c JOIN sizes s USING (hospital_id) WHERE s.site_stays >= 10
"""

PICK_SITES_SQL = """
WITH stays AS (SELECT DISTINCT patientunitstayid, hospitalid FROM patient),
sizes AS (SELECT hospitalid, count(*) AS n FROM stays GROUP BY 1),
chosen AS (SELECT hospitalid FROM sizes ORDER BY n, hospitalid LIMIT 8)
SELECT patientunitstayid, hospitalid FROM stays WHERE hospitalid IN (SELECT hospitalid FROM chosen)
"""

FIRST_PATIENTS_SQL = _WITH_COHORT + """, firsts AS (
  SELECT patient_id FROM cohort GROUP BY 1 ORDER BY min(corr_id) LIMIT 2000)
SELECT corr_id, patient_id FROM cohort WHERE patient_id IN (SELECT patient_id FROM firsts)
"""

PATIENT_TIMELINE_SQL = _WITH_COHORT + """, firsts AS (
  SELECT patient_id FROM cohort GROUP BY 1 ORDER BY min(corr_id) LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY patient_id, health_system_id, visit_number, corr_id) AS INTEGER) AS seq,
       patient_id, health_system_id, visit_number, corr_id, length_of_stay, length_of_icu, will_return, will_die,
       will_readmit
FROM cohort WHERE patient_id IN (SELECT patient_id FROM firsts)
"""

VALUE_HISTOGRAM_SQL = _WITH_COHORT + """, v AS (SELECT length_of_icu AS x FROM cohort WHERE length_of_icu IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((x - b.lo) / ((b.hi - b.lo) / 10.0)) AS INTEGER), 9) END AS bin
           FROM v, b),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT bins.bin, b.lo + bins.bin * (b.hi - b.lo) / 10.0 AS lower, b.lo + (bins.bin + 1) * (b.hi - b.lo) / 10.0 AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n
FROM bins, b
"""

_NON_LABEL_COLUMNS = [c for c in COHORT_COLUMNS if c not in {"corr_id", "patient_id", *OUTCOMES}]

DROP_CONSTANT_COLUMNS_SQL = _WITH_COHORT + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_values, count(DISTINCT {c}) >= 2 AS kept FROM cohort"
    for c in _NON_LABEL_COLUMNS)

#: Spark type names of the cohort columns, as the column profile reports them.
_COHORT_TYPES = {
    "corr_id": "bigint", "patient_id": "string", "health_system_id": "bigint", "hospital_id": "int",
    "visit_number": "int", "age": "int", "gender": "int", "ethnicity": "string", "weight": "double",
    "height": "double", "bmi": "double", "length_of_stay": "double", "length_of_icu": "double",
    "icu_admission_time": "double", "visits_current_stay": "int", "will_return": "int", "will_die": "int",
    "will_readmit": "int", "will_stay_long": "int", "unit_readmission": "int", "survive_current_icu": "int",
}

COLUMN_PROFILE_SQL = _WITH_COHORT + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, "
    + ("NULL::DOUBLE" if t == "string" else f"CAST(sum({c}) AS DOUBLE)")
    + f" AS sum, count(DISTINCT {c}) AS distinct_values, count(*) - count({c}) AS nulls FROM cohort"
    for c, t in _COHORT_TYPES.items())
