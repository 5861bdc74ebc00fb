from pyspark.sql import Row

from carelake.operators.cohort import build_cohort
from carelake.plans import cohort as plan
from carelake.operators.cohort import COHORT_COLUMNS
from tests.oracle import assert_matches_sql


def _patient(spark, rows):
    cols = ("patientunitstayid uniquepid patienthealthsystemstayid hospitalid unitvisitnumber age gender "
            "ethnicity admissionweight admissionheight hospitaladmitoffset hospitaldischargeoffset "
            "unitdischargeoffset hospitaldischargeyear unitadmitsource unittype unitstaytype "
            "unitdischargestatus unitdischargelocation").split()
    schema = ("patientunitstayid bigint, uniquepid string, patienthealthsystemstayid bigint, hospitalid int, "
              "unitvisitnumber int, age string, gender string, ethnicity string, admissionweight double, "
              "admissionheight double, hospitaladmitoffset int, hospitaldischargeoffset int, "
              "unitdischargeoffset int, hospitaldischargeyear int, unitadmitsource string, unittype string, "
              "unitstaytype string, unitdischargestatus string, unitdischargelocation string")
    return spark.createDataFrame([dict(zip(cols, r)) for r in rows], schema)


def test_small_case_labels(spark):
    # Invented stays covering the gender filter, late age filter and labels.
    rows = [
        (1, "A", 10, 1, 1, "> 89", "Female", None, 80.0, 200.0, 0, 7200, 100, 2014, "ED", "MICU", "admit", "Alive", "Floor"),
        (2, "A", 10, 1, 2, None, "Female", None, 80.0, 200.0, 0, 3000, 100, 2014, "ED", "MICU", "readmit", "Expired", "Death"),
        (3, "B", 20, 1, 1, "45", "Male", None, 70.0, 1.7, 0, 7201, 100, 2014, "ED", "MICU", "admit", "Alive", "Other ICU"),
        (4, "B", 20, 1, 2, "45", "Female", None, None, 170.0, 0, -120, 100, 2014, "ED", "MICU", "transfer", None, "Home"),
        (5, "C", 30, 1, 1, "60", "Unknown", None, 60.0, 160.0, 0, 600, 100, 2014, "ED", "MICU", "admit", "Alive", "Home"),
        (6, "D", 40, 1, 1, "0", None, None, 50.0, 0.0, 0, 30, 100, 2014, "ED", "MICU", "readmit", "Alive", "Death"),
        (7, "E", 50, 1, 1, "", "Male", None, 50.0, 0.0, 0, 30, 100, 2014, "ED", "MICU", "admit", "Alive", "Floor"),
        (8, "F", 60, 1, 1, "30", None, None, 50.0, 150.0, 0, 30, 100, 2014, "ED", "MICU", "admit", "Alive", "Floor"),
        (9, "F", 61, 1, 1, "30", "Female", None, 50.0, 150.0, 0, 30, 100, 2014, "ED", "MICU", "admit", "Alive", "Floor"),
    ]
    out = {r.corr_id: r for r in build_cohort(_patient(spark, rows)).collect()}
    assert sorted(out) == [1, 3, 4, 6, 8, 9]
    r1 = out[1]
    assert (r1.age, r1.gender, r1.will_return, r1.will_readmit, r1.will_die, r1.survive_current_icu) == (90, 0, 1, 1, 1, 1)
    assert abs(r1.bmi - 20.0) < 1e-3 and abs(r1.length_of_stay - 120.0) < 1e-9 and r1.will_stay_long == 0
    r3 = out[3]
    assert (r3.gender, r3.bmi, r3.will_stay_long, r3.will_return) == (1, 0.0, 1, 1)
    r4 = out[4]
    assert (r4.gender, r4.bmi, r4.survive_current_icu, r4.will_die) == (1, None, 0, 0)
    assert abs(r4.length_of_stay - 2.0) < 1e-9
    r6 = out[6]
    assert (r6.age, r6.gender, r6.bmi, r6.will_die, r6.unit_readmission) == (0, 1, 0.0, 1, 1)
    # A NULL gender on the patient's first stay decides the patient's gender.
    assert out[8].gender == 1 and out[9].gender == 1
    assert out[1].ethnicity == "Unknown"


def test_cohort_matches_sql(spark, small):
    assert_matches_sql(plan.cohort(spark, small).select(*COHORT_COLUMNS), small, plan.STAY_COHORT_SQL)


def test_cohort_odd_rows_match_sql(spark, odd):
    assert_matches_sql(plan.cohort(spark, odd).select(*COHORT_COLUMNS), odd, plan.STAY_COHORT_SQL)


def test_attach_severity_matches_sql(spark, odd):
    assert_matches_sql(plan.attach_severity_job(spark, odd), odd, plan.ATTACH_SEVERITY_SQL)


def test_nonzero_stays(spark, small):
    assert_matches_sql(plan.nonzero_stays_job(spark, small), small, plan.NONZERO_STAYS_SQL)


def test_stage_reused_after_completion(spark, tiny):
    first = plan.stage_restart_job(spark, tiny)
    rows = sorted(first.collect())
    again = plan.stage_restart_job(spark, tiny)
    assert sorted(again.collect()) == rows
    assert first.inputFiles() == again.inputFiles()


def test_stage_restart_rows_match_sql(spark, odd):
    assert_matches_sql(plan.stage_restart_job(spark, odd), odd, plan.STAGE_RESTART_SQL)
