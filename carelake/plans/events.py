"""Jobs over the clinical event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import events as ev
from carelake.operators.cohort import COHORT_COLUMNS
from carelake.operators.severity import SEVERITY_FEATURES
from carelake.plans.cohort import cohort, cohort_with_severity
from carelake.sources.csvrecords import export_csv
from carelake.sources.store import write_and_read, write_table
from carelake.sources.tables import load_table


def active_medications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Medication orders that were not cancelled."""
    med = load_table(spark, source_dir, "medication")
    return ev.active_medications(med).select("medicationid", "patientunitstayid", "drugstartoffset", "drugname",
                                             "dosage", "gtc")


def complete_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lab events with every extracted field present (lab type may be missing)."""
    return ev.complete_events(load_table(spark, source_dir, "lab"), ev.REQUIRED_FIELDS["lab"])


def observation_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay: diagnosis events inside and outside the first 1000 minutes."""
    return ev.window_counts(load_table(spark, source_dir, "diagnosis"), "diagnosisoffset", ev.CUTOFF_MINUTES)


def diagnosis_code_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed diagnosis codes of patient stays, written as the code table."""
    stays = load_table(spark, source_dir, "patient", ["patientunitstayid", "uniquepid", "hospitalid"])
    diag = load_table(spark, source_dir, "diagnosis", ["diagnosisid", "patientunitstayid", "icd9code"])
    joined = diag.join(stays, "patientunitstayid")
    codes = ev.diagnosis_codes(joined, carry=["diagnosisid", "patientunitstayid", "uniquepid", "hospitalid"])
    table = codes.select("diagnosisid", F.col("patientunitstayid").alias("corr_id"),
                         F.col("uniquepid").alias("patient_id"), F.col("hospitalid").alias("hospital_id"),
                         "letter", "number", "decimal", "full_code")
    return write_and_read(table, "diagnosis_code_table")


def diagnosis_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay and code: parsed diagnosis codes before the cutoff."""
    return ev.diagnosis_counts(load_table(spark, source_dir, "diagnosis"))


def drug_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay and drug class: active orders started before the cutoff."""
    return ev.drug_counts(load_table(spark, source_dir, "medication"))


def history_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay and note type: usable past-history entries."""
    return ev.history_counts(load_table(spark, source_dir, "past_history"))


def parse_lab_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lab row with the number read from its result text."""
    return ev.parse_lab_values(load_table(spark, source_dir, "lab"))


def lab_maxima_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest parsed value per stay and lab before the cutoff."""
    return ev.lab_maxima(load_table(spark, source_dir, "lab"))


def approx_lab_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lab name: count and approximate quartiles of parsed values, all offsets."""
    lab = load_table(spark, source_dir, "lab", ["labid", "patientunitstayid", "labname", "labresulttext"])
    return ev.approx_lab_quantiles(ev.parse_lab_values(lab))


def array_token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay, source attribute and token: rows carrying the token."""
    lab = load_table(spark, source_dir, "lab", ["patientunitstayid", "labname", "labtypeid"])
    hist = load_table(spark, source_dir, "past_history",
                      ["patientunitstayid", "pasthistorynotetype", "pasthistoryvalue"])
    diag = load_table(spark, source_dir, "diagnosis", ["patientunitstayid", "icd9code"])
    return ev.array_token_counts({
        "labname": (lab, F.col("labname")),
        "labtypeid": (lab, F.col("labtypeid")),
        "note_type": (hist, F.col("pasthistorynotetype")),
        "history_value": (hist, F.col("pasthistoryvalue")),
        "icd9code": (diag, F.col("icd9code")),
    })


def distinct_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stay: sorted distinct note types and values of its history."""
    return ev.distinct_history(load_table(spark, source_dir, "past_history"))


def _event_tables(spark, source_dir):
    return (load_table(spark, source_dir, "diagnosis"), load_table(spark, source_dir, "lab"),
            load_table(spark, source_dir, "past_history"), load_table(spark, source_dir, "medication"))


def event_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient stay, four sorted lists of its usable events."""
    stays = (load_table(spark, source_dir, "patient", ["patientunitstayid"])
             .filter(F.col("patientunitstayid").isNotNull()).distinct()
             .withColumnRenamed("patientunitstayid", "corr_id"))
    return ev.event_lists(stays, *_event_tables(spark, source_dir))


def stay_event_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient stay, its usable events one row each with their list position.

    The long form of :func:`event_lists_job`, for stays with too many events
    to hold in one row.
    """
    stays = (load_table(spark, source_dir, "patient", ["patientunitstayid"])
             .filter(F.col("patientunitstayid").isNotNull()).distinct()
             .withColumnRenamed("patientunitstayid", "corr_id"))
    return ev.event_rows(stays, *_event_tables(spark, source_dir))


def stay_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One consolidated record per cohort stay: cohort fields, severity inputs
    and four event lists, written partitioned by hospital.

    A stay without a severity row gets 0 in its 24 severity inputs. Returns
    the written records.
    """
    stays = cohort_with_severity(spark, source_dir, absent=0.0).select(*COHORT_COLUMNS, *SEVERITY_FEATURES)
    records = ev.event_lists(stays, *_event_tables(spark, source_dir))
    # Grouped by hospital before the partitioned write, so each task writes one
    # or a few hospital folders instead of a file in every folder; the range
    # split spreads a large hospital over several tasks.
    records = records.repartitionByRange("hospital_id", "corr_id")
    path = write_table(records, "stay_records", partition_by=["hospital_id"])
    return spark.read.parquet(path)


def export_stay_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every cohort stay with its severity inputs and event lists as CSV per hospital; return part of the columns, read back."""
    stays = cohort_with_severity(spark, source_dir).select(*COHORT_COLUMNS, *SEVERITY_FEATURES)
    records = ev.event_lists(stays, *_event_tables(spark, source_dir))
    return export_csv(records, "stay_records_csv").select(
        "corr_id", "patient_id", "hospital_id", "ethnicity", "bmi", "aps_ph", "diagnoses", "labs", "history", "medications")


_CUT = ev.CUTOFF_MINUTES

# Reference SQL (DuckDB) of the event jobs.
ACTIVE_MEDICATIONS_SQL = """
SELECT medicationid, patientunitstayid, drugstartoffset, drugname, dosage, gtc FROM medication
WHERE drugordercancelled = 'No'
"""

COMPLETE_EVENTS_SQL = """
SELECT labid, patientunitstayid, labresultoffset, labtypeid, labname, labresulttext FROM lab
WHERE labid IS NOT NULL AND patientunitstayid IS NOT NULL AND labresultoffset IS NOT NULL
  AND labname IS NOT NULL AND labresulttext IS NOT NULL
"""

OBSERVATION_WINDOW_SQL = f"""
SELECT patientunitstayid, count(*) AS n_events, count(*) FILTER (WHERE diagnosisoffset < {_CUT}) AS n_inside,
       count(*) - count(*) FILTER (WHERE diagnosisoffset < {_CUT}) AS n_outside
FROM diagnosis GROUP BY 1
"""

_TOKENS = r"""
  SELECT {carry}, unnest(string_split(translate(icd9code, '''!@#$[]', ''), ', ')) AS tok
  FROM {source} WHERE icd9code IS NOT NULL
"""
_PARTS = r"""
  SELECT {carry}, substr(tok, 1, 1) AS letter, substr(tok, 2, 2) AS number,
         regexp_extract(tok, '([1-9]?[0-9])$', 1) AS decimal
  FROM tokens
  WHERE length(tok) >= 3 AND regexp_matches(tok, '^\pL[0-9]{{2}}') AND regexp_extract(tok, '([1-9]?[0-9])$', 1) <> ''
"""

DIAGNOSIS_CODE_TABLE_SQL = ("WITH src AS (SELECT d.diagnosisid, d.patientunitstayid, p.uniquepid, p.hospitalid, d.icd9code "
                            "FROM diagnosis d JOIN patient p USING (patientunitstayid)),\n tokens AS ("
                            + _TOKENS.format(carry="diagnosisid, patientunitstayid, uniquepid, hospitalid", source="src")
                            + "),\n parts AS (" + _PARTS.format(carry="diagnosisid, patientunitstayid, uniquepid, hospitalid")
                            + ")\nSELECT diagnosisid, patientunitstayid AS corr_id, uniquepid AS patient_id, "
                              "hospitalid AS hospital_id, letter, number, decimal, "
                              "letter || number || '.' || decimal AS full_code FROM parts")

DIAGNOSIS_COUNTS_SQL = (f"WITH src AS (SELECT * FROM diagnosis WHERE diagnosisid IS NOT NULL AND patientunitstayid IS NOT NULL "
                        f"AND icd9code IS NOT NULL AND diagnosisoffset IS NOT NULL AND activeupondischarge IS NOT NULL "
                        f"AND diagnosisoffset < {_CUT}),\n tokens AS ("
                        + _TOKENS.format(carry="patientunitstayid", source="src")
                        + "),\n parts AS (" + _PARTS.format(carry="patientunitstayid")
                        + ")\nSELECT patientunitstayid, 'diagnosis_ICD9code_' || letter || number || '.' || decimal AS feature, "
                          "count(*) AS n FROM parts GROUP BY 1, 2")

DRUG_COUNTS_SQL = f"""
SELECT patientunitstayid, gtc, 'gtc_code_' || CAST(gtc AS VARCHAR) AS feature, count(*) AS n
FROM medication
WHERE drugordercancelled = 'No' AND medicationid IS NOT NULL AND patientunitstayid IS NOT NULL
  AND drugorderoffset IS NOT NULL AND drugstartoffset IS NOT NULL AND drugstopoffset IS NOT NULL
  AND drugname IS NOT NULL AND drughiclseqno IS NOT NULL AND dosage IS NOT NULL AND gtc IS NOT NULL
  AND drugstartoffset < {_CUT}
GROUP BY 1, 2
"""

HISTORY_COUNTS_SQL = """
SELECT patientunitstayid, pasthistorynotetype AS note_type, 'pasthistory_' || pasthistorynotetype AS feature,
       count(*) AS n
FROM past_history
WHERE pasthistoryid IS NOT NULL AND patientunitstayid IS NOT NULL AND pasthistoryoffset IS NOT NULL
  AND pasthistoryenteredoffset IS NOT NULL AND pasthistorynotetype IS NOT NULL AND pasthistoryvalue IS NOT NULL
GROUP BY 1, 2
"""

_LAB_VALUE = r"""CASE WHEN regexp_full_match(trim(regexp_replace(regexp_replace(regexp_replace(labresulttext, '^[<>]', ''), ' $', ''), '%$', '')),
  '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(trim(regexp_replace(regexp_replace(regexp_replace(labresulttext, '^[<>]', ''), ' $', ''), '%$', '')) AS DOUBLE) END"""

PARSE_LAB_VALUES_SQL = f"SELECT labid, patientunitstayid, labname, labresulttext, {_LAB_VALUE} AS value FROM lab"

LAB_MAXIMA_SQL = f"""
WITH v AS (SELECT patientunitstayid, labname, {_LAB_VALUE} AS value FROM lab
           WHERE labid IS NOT NULL AND patientunitstayid IS NOT NULL AND labresultoffset IS NOT NULL
             AND labname IS NOT NULL AND labresulttext IS NOT NULL AND labresultoffset < {_CUT})
SELECT patientunitstayid, labname, max(value) AS max_value FROM v WHERE value IS NOT NULL GROUP BY 1, 2
"""

ARRAY_TOKEN_COUNTS_SQL = """
WITH t AS (
  SELECT patientunitstayid, 'labname' AS source, labname AS token FROM lab
  UNION ALL SELECT patientunitstayid, 'labtypeid', CAST(labtypeid AS VARCHAR) FROM lab
  UNION ALL SELECT patientunitstayid, 'note_type', pasthistorynotetype FROM past_history
  UNION ALL SELECT patientunitstayid, 'history_value', pasthistoryvalue FROM past_history
  UNION ALL SELECT patientunitstayid, 'icd9code', icd9code FROM diagnosis)
SELECT patientunitstayid, source, token, count(*) AS n FROM t WHERE token IS NOT NULL GROUP BY 1, 2, 3
"""

DISTINCT_HISTORY_SQL = """
SELECT patientunitstayid,
       coalesce(list_sort(list_distinct(list(pasthistorynotetype))), []) AS note_types,
       coalesce(list_sort(list_distinct(list(pasthistoryvalue))), []) AS "values"
FROM past_history GROUP BY 1
"""

_USABLE_EVENTS = f"""
stays AS (SELECT DISTINCT patientunitstayid AS corr_id FROM patient WHERE patientunitstayid IS NOT NULL),
dx AS (SELECT patientunitstayid, diagnosisoffset AS "offset", diagnosisid AS id, icd9code AS a, NULL::VARCHAR AS b
       FROM diagnosis WHERE diagnosisid IS NOT NULL AND patientunitstayid IS NOT NULL AND icd9code IS NOT NULL
         AND diagnosisoffset IS NOT NULL AND activeupondischarge IS NOT NULL AND diagnosisoffset < {_CUT}),
lb AS (SELECT patientunitstayid, labresultoffset AS "offset", labid AS id, labname AS a, labresulttext AS b
       FROM lab WHERE labid IS NOT NULL AND patientunitstayid IS NOT NULL AND labresultoffset IS NOT NULL
         AND labname IS NOT NULL AND labresulttext IS NOT NULL AND labresultoffset < {_CUT}),
hx AS (SELECT patientunitstayid, pasthistoryoffset AS "offset", pasthistoryid AS id, pasthistorynotetype AS a,
              pasthistoryvalue AS b
       FROM past_history WHERE pasthistoryid IS NOT NULL AND patientunitstayid IS NOT NULL
         AND pasthistoryoffset IS NOT NULL AND pasthistoryenteredoffset IS NOT NULL
         AND pasthistorynotetype IS NOT NULL AND pasthistoryvalue IS NOT NULL),
mx AS (SELECT patientunitstayid, drugstartoffset AS "offset", medicationid AS id, drugname AS a, gtc AS g
       FROM medication WHERE drugordercancelled = 'No' AND medicationid IS NOT NULL AND patientunitstayid IS NOT NULL
         AND drugorderoffset IS NOT NULL AND drugstartoffset IS NOT NULL AND drugstopoffset IS NOT NULL
         AND drugname IS NOT NULL AND drughiclseqno IS NOT NULL AND dosage IS NOT NULL AND gtc IS NOT NULL
         AND drugstartoffset < {_CUT})"""

EVENT_LISTS_SQL = f"""
WITH {_USABLE_EVENTS},
d AS (SELECT patientunitstayid, list(struct_pack("offset" := "offset", id := id, code := a)
             ORDER BY "offset", id, a) AS l FROM dx GROUP BY 1),
l AS (SELECT patientunitstayid, list(struct_pack("offset" := "offset", id := id, name := a, text := b)
             ORDER BY "offset", id, a, b) AS l FROM lb GROUP BY 1),
h AS (SELECT patientunitstayid, list(struct_pack("offset" := "offset", id := id, note_type := a, value := b)
             ORDER BY "offset", id, a, b) AS l FROM hx GROUP BY 1),
m AS (SELECT patientunitstayid, list(struct_pack("offset" := "offset", id := id, drug := a, gtc := g)
             ORDER BY "offset", id, a, g) AS l FROM mx GROUP BY 1)
SELECT s.corr_id, coalesce(d.l, []) AS diagnoses, coalesce(l.l, []) AS labs, coalesce(h.l, []) AS history,
       coalesce(m.l, []) AS medications
FROM stays s
LEFT JOIN d ON d.patientunitstayid = s.corr_id LEFT JOIN l ON l.patientunitstayid = s.corr_id
LEFT JOIN h ON h.patientunitstayid = s.corr_id LEFT JOIN m ON m.patientunitstayid = s.corr_id
"""

STAY_EVENT_ROWS_SQL = f"""
WITH {_USABLE_EVENTS},
ev AS (
  SELECT patientunitstayid, 'diagnoses' AS family, "offset", id, a AS attr1, b AS attr2,
         row_number() OVER (PARTITION BY patientunitstayid ORDER BY "offset", id, a) AS position FROM dx
  UNION ALL
  SELECT patientunitstayid, 'labs', "offset", id, a, b,
         row_number() OVER (PARTITION BY patientunitstayid ORDER BY "offset", id, a, b) FROM lb
  UNION ALL
  SELECT patientunitstayid, 'history', "offset", id, a, b,
         row_number() OVER (PARTITION BY patientunitstayid ORDER BY "offset", id, a, b) FROM hx
  UNION ALL
  SELECT patientunitstayid, 'medications', "offset", id, a, CAST(g AS VARCHAR),
         row_number() OVER (PARTITION BY patientunitstayid ORDER BY "offset", id, a, g) FROM mx)
SELECT ev.patientunitstayid AS corr_id, family, position, "offset", id, attr1, attr2
FROM ev JOIN stays s ON s.corr_id = ev.patientunitstayid
"""
