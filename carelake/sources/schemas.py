"""Declared schemas of the six clinical source tables.

Columns are always selected by name, so files may carry extra columns or
store them in another order. Types follow the source data dictionary.
"""

from __future__ import annotations

#: The 24 severity (APACHE) inputs, in their canonical order.
SEVERITY_COLUMNS = [
    "intubated", "vent", "dialysis", "eyes", "motor", "verbal", "meds", "urine",
    "wbc", "temperature", "respiratoryrate", "sodium", "heartrate", "meanbp", "ph",
    "hematocrit", "creatinine", "albumin", "pao2", "pco2", "bun", "glucose",
    "bilirubin", "fio2",
]

#: Declared (name, Spark SQL type) pairs per source table.
SOURCE_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "patient": [
        ("patientunitstayid", "BIGINT"), ("uniquepid", "STRING"),
        ("patienthealthsystemstayid", "BIGINT"), ("hospitalid", "INT"),
        ("unitvisitnumber", "INT"), ("age", "STRING"), ("gender", "STRING"),
        ("ethnicity", "STRING"), ("admissionweight", "DOUBLE"),
        ("admissionheight", "DOUBLE"), ("hospitaladmitoffset", "INT"),
        ("hospitaldischargeoffset", "INT"), ("unitdischargeoffset", "INT"),
        ("hospitaldischargeyear", "INT"), ("hospitaldischargestatus", "STRING"),
        ("unitadmitsource", "STRING"), ("unittype", "STRING"),
        ("unitstaytype", "STRING"), ("unitdischargestatus", "STRING"),
        ("unitdischargelocation", "STRING"),
    ],
    "diagnosis": [
        ("diagnosisid", "BIGINT"), ("patientunitstayid", "BIGINT"),
        ("icd9code", "STRING"), ("diagnosisoffset", "INT"),
        ("activeupondischarge", "BOOLEAN"),
    ],
    "lab": [
        ("labid", "BIGINT"), ("patientunitstayid", "BIGINT"),
        ("labresultoffset", "INT"), ("labtypeid", "INT"), ("labname", "STRING"),
        ("labresulttext", "STRING"),
    ],
    "past_history": [
        ("pasthistoryid", "BIGINT"), ("patientunitstayid", "BIGINT"),
        ("pasthistoryoffset", "INT"), ("pasthistoryenteredoffset", "INT"),
        ("pasthistorynotetype", "STRING"), ("pasthistoryvalue", "STRING"),
    ],
    "medication": [
        ("medicationid", "BIGINT"), ("patientunitstayid", "BIGINT"),
        ("drugordercancelled", "STRING"), ("drugorderoffset", "INT"),
        ("drugstartoffset", "INT"), ("drugstopoffset", "INT"),
        ("drugname", "STRING"), ("drughiclseqno", "INT"), ("dosage", "STRING"),
        ("gtc", "INT"),
    ],
    "apache_aps_var": [("patientunitstayid", "BIGINT")]
    + [(c, "DOUBLE") for c in SEVERITY_COLUMNS],
}

#: Columns read beyond the declared ones by particular jobs.
EXTRA_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "lab": [("labresultrevisedoffset", "INT")],
    "apache_aps_var": [("apacheapsvarid", "BIGINT")],
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)


def ddl(table: str) -> str:
    """Spark DDL string of a table's declared schema."""
    return ", ".join(f"{n} {t}" for n, t in SOURCE_SCHEMAS[table])
