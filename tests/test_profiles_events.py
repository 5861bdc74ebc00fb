import pytest

from carelake.plans import events as ev
from carelake.plans import profiles as pr
from tests.oracle import assert_matches_sql

PROFILE_CASES = [
    (pr.site_population_job, pr.SITE_POPULATION_SQL),
    (pr.site_moments_job, pr.SITE_MOMENTS_SQL),
    (pr.between_site_stats_job, pr.BETWEEN_SITE_STATS_SQL),
    (pr.site_ethnicity_mix_job, pr.SITE_ETHNICITY_MIX_SQL),
    (pr.site_severity_stats_job, pr.SITE_SEVERITY_STATS_SQL),
    (pr.site_missingness_job, pr.SITE_MISSINGNESS_SQL),
    (pr.admission_visit_stats_job, pr.ADMISSION_VISIT_STATS_SQL),
    (pr.patient_outcome_means_job, pr.PATIENT_OUTCOME_MEANS_SQL),
    (pr.hospital_comparison_job, pr.HOSPITAL_COMPARISON_SQL),
    (pr.min_site_size_job, pr.MIN_SITE_SIZE_SQL),
    (pr.pick_sites_job, pr.PICK_SITES_SQL),
    (pr.first_patients_job, pr.FIRST_PATIENTS_SQL),
    (pr.patient_timeline_job, pr.PATIENT_TIMELINE_SQL),
    (pr.value_histogram_job, pr.VALUE_HISTOGRAM_SQL),
    (pr.drop_constant_columns_job, pr.DROP_CONSTANT_COLUMNS_SQL),
    (pr.column_profile_job, pr.COLUMN_PROFILE_SQL),
]

EVENT_CASES = [
    (ev.active_medications_job, ev.ACTIVE_MEDICATIONS_SQL),
    (ev.complete_events_job, ev.COMPLETE_EVENTS_SQL),
    (ev.observation_window_job, ev.OBSERVATION_WINDOW_SQL),
    (ev.diagnosis_code_table_job, ev.DIAGNOSIS_CODE_TABLE_SQL),
    (ev.diagnosis_counts_job, ev.DIAGNOSIS_COUNTS_SQL),
    (ev.drug_counts_job, ev.DRUG_COUNTS_SQL),
    (ev.history_counts_job, ev.HISTORY_COUNTS_SQL),
    (ev.parse_lab_values_job, ev.PARSE_LAB_VALUES_SQL),
    (ev.lab_maxima_job, ev.LAB_MAXIMA_SQL),
    (ev.array_token_counts_job, ev.ARRAY_TOKEN_COUNTS_SQL),
    (ev.distinct_history_job, ev.DISTINCT_HISTORY_SQL),
    (ev.event_lists_job, ev.EVENT_LISTS_SQL),
    (ev.stay_event_rows_job, ev.STAY_EVENT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", PROFILE_CASES + EVENT_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_hospital_profile_has_total_row(spark, small):
    rows = pr.hospital_profile_job(spark, small).collect()
    totals = [r for r in rows if r.scope == "total"]
    assert len(totals) == 1 and totals[0].hospital_id is None
    assert totals[0].n_stays == sum(r.n_stays for r in rows if r.scope == "hospital")


def test_column_profile_counts(spark, small):
    prof = {r.column: r for r in pr.column_profile_job(spark, small).collect()}
    assert prof["corr_id"].nulls == 0 and prof["corr_id"].type == "bigint"
    cohort_rows = pr.cohort(spark, small).count()
    assert prof["corr_id"].distinct_values == cohort_rows
    assert prof["ethnicity"].sum is None


def test_hospital_profile_counts_patients_once(spark, odd):
    from carelake.plans.cohort import cohort
    from carelake.plans.profiles import hospital_profile_job

    patients = {}
    for r in cohort(spark, odd).select("hospital_id", "patient_id").collect():
        for site in (("hospital", r.hospital_id), ("total", None)):
            patients.setdefault(site, []).append(r.patient_id)
    got = {(r.scope, r.hospital_id): (r.n_stays, r.n_patients) for r in hospital_profile_job(spark, odd).collect()}
    assert got == {site: (len(ids), len(set(ids) - {None})) for site, ids in patients.items()}
