"""Clinical event tables: filters, parsed codes, per-stay counts and lists.

Counts and maxima are grouped aggregates keyed by (stay, feature), so Spark
aggregates partially before the shuffle and a stay holding a large share of
all events is reduced map-side. Filters are written before any aggregation so
that Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.codes import (DIAGNOSIS_FEATURE_PREFIX, code_parts, code_tokens, full_code)
from carelake.functions.labs import lab_value
from carelake.operators.ranking import running_totals

#: Default observation window: events strictly before this many minutes.
CUTOFF_MINUTES = 1000

#: Fields that must all be present for an event to be usable, per family.
REQUIRED_FIELDS = {
    "diagnosis": ["diagnosisid", "patientunitstayid", "icd9code", "diagnosisoffset", "activeupondischarge"],
    "lab": ["labid", "patientunitstayid", "labresultoffset", "labname", "labresulttext"],
    "past_history": ["pasthistoryid", "patientunitstayid", "pasthistoryoffset", "pasthistoryenteredoffset",
                     "pasthistorynotetype", "pasthistoryvalue"],
    "medication": ["medicationid", "patientunitstayid", "drugorderoffset", "drugstartoffset", "drugstopoffset",
                   "drugname", "drughiclseqno", "dosage", "gtc"],
}


def all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def active_medications(medication: DataFrame) -> DataFrame:
    """Orders whose cancelled flag is exactly 'No' (case-sensitive, untrimmed)."""
    return medication.filter(F.col("drugordercancelled") == "No")


def complete_events(events: DataFrame, required: list[str]) -> DataFrame:
    """Events with every one of ``required`` non-NULL; repeats kept."""
    return events.filter(all_present(required))


def observation_window(events: DataFrame, offset_col: str, cutoff: int = CUTOFF_MINUTES) -> DataFrame:
    """Events with offset strictly below ``cutoff`` (no lower bound; NULL is outside)."""
    return events.filter(F.col(offset_col) < cutoff)


def window_counts(events: DataFrame, offset_col: str, cutoff: int = CUTOFF_MINUTES) -> DataFrame:
    """Per stay: all events, events inside the window and outside it."""
    inside = F.count_if(F.col(offset_col) < cutoff)
    return (events.groupBy("patientunitstayid")
            .agg(F.count(F.lit(1)).alias("n_events"), inside.alias("n_inside"))
            .withColumn("n_outside", F.col("n_events") - F.col("n_inside")))


def usable_diagnoses(diagnosis: DataFrame, cutoff: int | None = CUTOFF_MINUTES) -> DataFrame:
    d = complete_events(diagnosis, REQUIRED_FIELDS["diagnosis"])
    return observation_window(d, "diagnosisoffset", cutoff) if cutoff is not None else d


def usable_labs(lab: DataFrame, cutoff: int | None = CUTOFF_MINUTES) -> DataFrame:
    lb = complete_events(lab, REQUIRED_FIELDS["lab"])
    return observation_window(lb, "labresultoffset", cutoff) if cutoff is not None else lb


def usable_history(history: DataFrame) -> DataFrame:
    return complete_events(history, REQUIRED_FIELDS["past_history"])


def usable_medications(medication: DataFrame, cutoff: int | None = CUTOFF_MINUTES) -> DataFrame:
    m = complete_events(active_medications(medication), REQUIRED_FIELDS["medication"])
    return observation_window(m, "drugstartoffset", cutoff) if cutoff is not None else m


def diagnosis_codes(diagnosis: DataFrame, keep_suffix: bool = False, carry: list[str] | None = None) -> DataFrame:
    """One row per kept code token of each diagnosis row.

    Returns ``carry`` columns (default diagnosisid, patientunitstayid) plus
    letter, number, decimal and full_code. Repeated tokens each give a row.
    """
    carry = carry or ["diagnosisid", "patientunitstayid"]
    tokens = (diagnosis.filter(F.col("icd9code").isNotNull())
              .select(*carry, F.explode(code_tokens(F.col("icd9code"))).alias("_token")))
    keep, letter, number, decimal = code_parts(F.col("_token"), keep_suffix)
    return (tokens.filter(keep)
            .select(*carry, letter.alias("letter"), number.alias("number"), decimal.alias("decimal"))
            .withColumn("full_code", full_code(F.col("letter"), F.col("number"), F.col("decimal"), keep_suffix)))


def diagnosis_counts(diagnosis: DataFrame, cutoff: int = CUTOFF_MINUTES, keep_suffix: bool = False) -> DataFrame:
    """Per (stay, code feature): number of tokens giving the code before the cutoff."""
    codes = diagnosis_codes(usable_diagnoses(diagnosis, cutoff), keep_suffix)
    return (codes.groupBy("patientunitstayid",
                          F.concat(F.lit(DIAGNOSIS_FEATURE_PREFIX), F.col("full_code")).alias("feature"))
            .agg(F.count(F.lit(1)).alias("n")))


def drug_counts(medication: DataFrame, cutoff: int = CUTOFF_MINUTES) -> DataFrame:
    """Per (stay, drug class): usable active orders started before the cutoff."""
    return (usable_medications(medication, cutoff)
            .groupBy("patientunitstayid", "gtc").agg(F.count(F.lit(1)).alias("n"))
            .select("patientunitstayid", "gtc",
                    F.concat(F.lit("gtc_code_"), F.col("gtc").cast("string")).alias("feature"), "n"))


def history_counts(history: DataFrame) -> DataFrame:
    """Per (stay, note type): usable history entries, no time cutoff."""
    return (usable_history(history)
            .groupBy("patientunitstayid", F.col("pasthistorynotetype").alias("note_type"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("patientunitstayid", "note_type",
                    F.concat(F.lit("pasthistory_"), F.col("note_type")).alias("feature"), "n"))


def parse_lab_values(lab: DataFrame) -> DataFrame:
    """Lab rows with the number read from their result text (NULL if none)."""
    return lab.select("labid", "patientunitstayid", "labname", "labresulttext",
                      lab_value(F.col("labresulttext")).alias("value"))


def approx_lab_quantiles(values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per lab name: exact count and approximate quartiles of parsed values.

    Uses Spark's mergeable quantile sketch (Greenwald-Khanna), so no group
    is sorted in one task; the rank error is at most n / ``accuracy``.
    """
    v = values.filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (v.groupBy("labname").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("labname", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def lab_maxima(lab: DataFrame, cutoff: int = CUTOFF_MINUTES, floor_at_zero: bool = False) -> DataFrame:
    """Largest parsed value per (stay, lab name) before the cutoff.

    Unparseable values are skipped; ``floor_at_zero`` raises negative maxima
    to 0 for consumers that expect zero-filled features.
    """
    vals = usable_labs(lab, cutoff).select("patientunitstayid", "labname",
                                           lab_value(F.col("labresulttext")).alias("value"))
    out = (vals.filter(F.col("value").isNotNull())
           .groupBy("patientunitstayid", "labname").agg(F.max("value").alias("max_value")))
    if floor_at_zero:
        out = out.withColumn("max_value", F.greatest(F.col("max_value"), F.lit(0.0)))
    return out


def array_token_counts(sources: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Per (stay, source, token): rows carrying the token, over the whole stay.

    ``sources`` maps a source name to (table, token expression). NULL tokens
    are skipped; no offset limit or completeness filter applies.
    """
    parts = []
    for name, (table, token) in sources.items():
        parts.append(table.select("patientunitstayid", F.lit(name).alias("source"),
                                  token.cast("string").alias("token")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.filter(F.col("token").isNotNull())
            .groupBy("patientunitstayid", "source", "token").agg(F.count(F.lit(1)).alias("n")))


def distinct_history(history: DataFrame) -> DataFrame:
    """Per stay: sorted distinct note types and values (empty list if none).

    Duplicates are removed before the shuffle, so a stay's lists hold only
    its distinct texts.
    """
    types = history.select("patientunitstayid", F.lit("t").alias("_k"), F.col("pasthistorynotetype").alias("_v"))
    values = history.select("patientunitstayid", F.lit("v").alias("_k"), F.col("pasthistoryvalue").alias("_v"))
    distinct = types.unionByName(values).distinct()
    return (distinct.groupBy("patientunitstayid").agg(
        F.sort_array(F.collect_list(F.when(F.col("_k") == "t", F.col("_v")))).alias("note_types"),
        F.sort_array(F.collect_list(F.when(F.col("_k") == "v", F.col("_v")))).alias("values")))


#: Nested list fields per family: (list column, source table, struct fields).
EVENT_LIST_FIELDS = {
    "diagnoses": [("diagnosisoffset", "offset"), ("diagnosisid", "id"), ("icd9code", "code")],
    "labs": [("labresultoffset", "offset"), ("labid", "id"), ("labname", "name"), ("labresulttext", "text")],
    "history": [("pasthistoryoffset", "offset"), ("pasthistoryid", "id"), ("pasthistorynotetype", "note_type"),
                ("pasthistoryvalue", "value")],
    "medications": [("drugstartoffset", "offset"), ("medicationid", "id"), ("drugname", "drug"), ("gtc", "gtc")],
}


def nest_events(events: DataFrame, list_col: str) -> DataFrame:
    """Per stay, the sorted list of its usable events as structs."""
    fields = EVENT_LIST_FIELDS[list_col]
    item = F.struct(*[F.col(src).alias(dst) for src, dst in fields])
    return events.groupBy(F.col("patientunitstayid").alias("_stay")).agg(
        F.sort_array(F.collect_list(item)).alias(list_col))


def event_lists(stays: DataFrame, diagnosis: DataFrame, lab: DataFrame, history: DataFrame,
                medication: DataFrame, stay_col: str = "corr_id", cutoff: int = CUTOFF_MINUTES) -> DataFrame:
    """Attach four sorted event lists to each stay; no events gives an empty list.

    Each family is aggregated on its own first and then left-joined on the
    stay key, so the joins are one-to-one.
    """
    families = {
        "diagnoses": usable_diagnoses(diagnosis, cutoff),
        "labs": usable_labs(lab, cutoff),
        "history": usable_history(history),
        "medications": usable_medications(medication, cutoff),
    }
    out = stays
    for list_col, events in families.items():
        nested = nest_events(events, list_col)
        out = out.join(nested, F.col(stay_col) == F.col("_stay"), "left").drop("_stay")
        out = out.withColumn(list_col, F.coalesce(F.col(list_col), F.array().cast(nested.schema[list_col].dataType)))
    return out


def event_rows(stays: DataFrame, diagnosis: DataFrame, lab: DataFrame, history: DataFrame,
               medication: DataFrame, stay_col: str = "corr_id", cutoff: int = CUTOFF_MINUTES) -> DataFrame:
    """The events of :func:`event_lists` as one row each, with their list position.

    Same usable events, same order (ascending by the list fields) and
    repeated rows kept, but long: (stay, family, position, offset, id, attr1,
    attr2), where the attributes are the list's two text fields (the code
    and NULL for diagnoses, the drug name and class for medications).
    Positions come from distributed running totals over rows range-partitioned
    on (stay, fields), so a stay with a very large share of all events is
    spread over many tasks and no single row has to hold its events.
    """
    ids = stays.select(F.col(stay_col).alias("patientunitstayid"))
    families = {
        "diagnoses": usable_diagnoses(diagnosis, cutoff),
        "labs": usable_labs(lab, cutoff),
        "history": usable_history(history),
        "medications": usable_medications(medication, cutoff),
    }
    parts = []
    for family, events in families.items():
        fields = [src for src, _ in EVENT_LIST_FIELDS[family]]
        rows = events.join(ids, "patientunitstayid", "left_semi").select("patientunitstayid", *fields)
        ranked = running_totals(rows, fields, group_cols=["patientunitstayid"])
        attrs = [F.col(c).cast("string") for c in fields[2:]] + [F.lit(None).cast("string")] * (4 - len(fields))
        parts.append(ranked.select(
            F.col("patientunitstayid").alias(stay_col), F.lit(family).alias("family"),
            F.col("position").cast("long").alias("position"), F.col(fields[0]).cast("int").alias("offset"),
            F.col(fields[1]).cast("long").alias("id"), attrs[0].alias("attr1"), attrs[1].alias("attr2")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
