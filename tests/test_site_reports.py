"""Attrition, data quality, correlations of encoded features, encoders, refreshed features and CSV exports."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.functions.jsoncells import from_cell, to_cell
from carelake.operators import correlations as corr
from carelake.operators import quality
from carelake.plans import events as pe
from carelake.plans import features as pf
from carelake.plans.cohort import PATIENT_COLUMNS, cohort
from carelake.plans.correlations import encoded_correlations_job
from carelake.sources.csvrecords import export_csv
from carelake.sources.featurestore import FeatureStore
from carelake.sources.store import new_run_id, read_table
from carelake.sources.tables import load_table


def test_attrition_by_hand(spark):
    # One admission with a stay that gets to the end and one that fails the gender filter; a patient seen at two hospitals.
    rows = [(1, "a", 10, 5, "Female", "60", "Expired", None), (2, "a", 10, 5, "Unknown", "60", "Alive", "Death"), (3, "a", 11, 6, None, "> 89", "Alive", "Home"),
            (4, "b", 12, 6, "Male", "", None, None), (5, "c", 13, 7, "Unknown", "5", None, None)]
    patient = spark.createDataFrame(rows, "patientunitstayid long, uniquepid string, patienthealthsystemstayid long, hospitalid int, gender string, "
                                          "age string, unitdischargestatus string, unitdischargelocation string")
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "patientunitstayid long")
    found = quality.attrition(patient, ids(1, 1, 3, 4, None), ids(1, 2)).collect()
    got = {(r["hospital_id"], r["step"]): tuple(r)[3:] for r in found}
    assert len(found) == 15 and {r["step_name"] for r in found} == set(quality.ATTRITION_STEPS)
    assert [got[5, i] for i in range(1, 6)] == [(2, 1, 1, 2)] + [(1, 1, 1, 1)] * 4
    assert [got[6, i] for i in range(1, 6)] == [(2, 2, 2, 0), (2, 2, 2, 0), (1, 1, 1, 0), (1, 1, 1, 0), (0, 0, 0, 0)]
    assert [got[7, i] for i in range(1, 6)] == [(1, 1, 1, 0)] + [(0, 0, 0, 0)] * 4


def test_data_quality_by_hand(spark):
    sites = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "patientunitstayid long, hospital_id int")
    rows = [(1, -1.0, 4.0, ""), (1, 0.0, 5.0, " "), (2, float("nan"), 0.0, None), (2, 36.5, None, "x"), (2, -2.0, 1.0, "x"), (9, -1.0, -1.0, "")]
    table = spark.createDataFrame(rows, "patientunitstayid long, temperature double, eyes double, note string")
    found = {(r["hospital_id"], r["column"]): tuple(r)[3:] for r in quality.column_quality(table, "t", sites).collect()}
    assert found == {(5, "patientunitstayid"): (5, 0, 0, 0), (5, "temperature"): (5, .2, .4, .2), (5, "eyes"): (5, .2, 0, .4), (5, "note"): (5, .4, 0, 0),
                     **{(6, c): (0, None, None, None) for c in table.columns}}


def mean_ranks(x: np.ndarray) -> np.ndarray:
    _, which, times = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(times) - (times - 1) / 2)[which]


def dense_correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    return None if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]


def test_sparse_correlations_equal_dense_ones(spark):
    rng = np.random.default_rng(1)
    n = 60
    y = {"flag": rng.integers(0, 2, n).astype(float), "hours": rng.exponential(9, n).round(1), "same": np.ones(n)}
    x = {"rare": np.zeros(n), "count": rng.integers(0, 4, n) * 1.0, "signed": rng.normal(0, 3, n).round() * rng.integers(0, 2, n), "full": rng.normal(140, 1, n), "one": np.full(n, 0.1)}
    x["rare"][7] = 2
    stays = spark.createDataFrame([(i, *(float(v[i]) for v in y.values())) for i in range(n)], "corr_id long, flag double, hours double, same double")
    values = [(i, "f", k, float(v[i])) for k, v in x.items() for i in range(n) if v[i] != 0 or (k == "signed" and i % 7 == 0)]
    found = corr.sparse_correlations(spark.createDataFrame(values, "corr_id long, family string, feature string, value double"), stays, list(y), ["family", "feature"]).collect()
    assert len(found) == len(x) * len(y)
    for r in found:
        a, b = x[r["feature"]], y[r["target"]]
        for got, want in ((r["pearson"], dense_correlation(a, b)), (r["spearman"], dense_correlation(mean_ranks(a), mean_ranks(b)))):
            assert (got is None and want is None) or abs(got - want) < 1e-9, r
        assert r["n_stays"] == sum(v[2] == r["feature"] for v in values)


def test_encoded_correlations_on_odd_rows(spark, odd):
    found = encoded_correlations_job(spark, odd)
    assert found.count() == found.select("target", "family", "feature").distinct().count() == 8 * found.select("family", "feature").distinct().count()
    assert found.filter("abs(pearson) > 1.000001 or abs(spearman) > 1.000001 or feature like 'unitstaytype%'").count() == 0


def test_encoder_by_hand(spark):
    schema = "corr_id long, family string, feature string, value double"
    # Five training stays. "common" is in four of them: 0, 1, 2, 3, 4; "rare" and "flag" have two values only.
    training = [(i, "lab", "common", float(i)) for i in (1, 2, 3, 4)] + [(1, "drug", "rare", 7.0)] + [(i, "onehot", "flag", 1.0) for i in range(4)]
    encoder = pf.fit_site_encoder(spark.createDataFrame(training, schema), 5)
    new = spark.createDataFrame([(10, "lab", "common", 6.0), (10, "drug", "rare", 2.0), (10, "lab", "COMMON", 1.0), (11, "onehot", "flag", 1.0)], schema)
    found = pf.encode_with(encoder, spark.createDataFrame([(10,), (11,), (12,)], "corr_id long"), new).collect()
    assert {tuple(r) for r in found} == {(10, "lab", "common", 2.0), (10, "drug", "rare", 2.0), (11, "lab", "common", -1.0), (11, "onehot", "flag", 1.0), (12, "lab", "common", -1.0)}


def test_new_site_never_changes_the_encoder(spark, tiny):
    found = pf.encode_new_site_job(spark, tiny)
    encoder = read_table(spark, "site_encoder")
    assert found.join(encoder, ["family", "feature"], "left_anti").count() == 0 < found.count() == found.select("corr_id", "family", "feature").distinct().count()
    unknown = read_table(spark, "unknown_features")
    assert unknown.join(encoder, ["family", "feature"], "left_semi").count() == 0


def test_refreshed_features_equal_a_rebuild(spark, odd):
    tables = {t: load_table(spark, odd, t, PATIENT_COLUMNS if t == "patient" else None) for t in ("patient", "diagnosis", "medication", "past_history", "lab")}
    want = pf.feature_table(spark, odd).distinct()
    for order in ([0, 1, 2, 3], [3, 1, 1, 0, 2]):
        store = FeatureStore(spark, f"test_features/{new_run_id()}", buckets=5)
        # Stay rows come in deliveries 2 and 3 only, after or before their events.
        parts = {i: {t: df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(2)) + F.lit(2 if t == "patient" else 2 * (i // 2)) == i) if t == "patient"
                     else df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(4)) == i) for t, df in tables.items()} for i in range(4)}
        taken = [pf.refresh_features(store, f"part-{i}", parts[i]) for i in order]
        assert taken == [i not in order[:k] for k, i in enumerate(order)]
        got = store.features()
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()


def test_delivery_writes_only_buckets_it_touches(spark):
    schema = "corr_id long, family string, feature string, value double"
    store = FeatureStore(spark, f"test_features/{new_run_id()}", buckets=50)
    none = spark.createDataFrame([], schema)
    flags = spark.createDataFrame([(i, "onehot", "x", 1.0) for i in range(40)], schema)
    assert store.take_in("a", spark.createDataFrame([(i, "drug", "d", 2.0) for i in range(41)], schema), flags)
    before = store._newest()
    assert store.take_in("b", spark.createDataFrame([(7, "drug", "d", 3.0), (7, "lab", "l", -1.0)], schema), none)
    after = store._newest()
    assert sum(before[b] != after[b] for b in before) == 1
    found = {tuple(r) for r in store.features().filter("family <> 'onehot'").collect()}
    assert found == {(i, "drug", "d", 5.0 if i == 7 else 2.0) for i in range(40)} | {(7, "lab", "l", -1.0)}
    with pytest.raises(ValueError, match="name"):
        store.take_in("../c", none, none)


def test_csv_keeps_every_value(spark):
    texts = [None, "", " ", "null", "NaN", 'a "b", c', "x\\y\\", "line\nbreak\r\n", "\t tab ", "é😀 \x01", "[1]", "'", "\\n", '"', ","]
    numbers = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e10, 3.0, float("inf"), 123456789.123456789, 1 / 3, 2.0 ** 53, 1.0, 2.0, 3.0, 4.0]
    rows = [(i, i % 2, t, x, None if i == 3 else [] if i == 4 else [(i, t), (None, None), (i, t)]) for i, (t, x) in enumerate(zip(texts, numbers, strict=True))]
    records = spark.createDataFrame(rows, "corr_id long, hospital_id int, text string, x double, events array<struct<offset:int,name:string>>")
    for part in (records, records.filter("corr_id > 2")):  # the second export replaces the first
        back = export_csv(part, "test_csv")
        assert back.schema.simpleString() == part.schema.simpleString()
        got, want = ({r["corr_id"]: repr(tuple(r)) for r in x.collect()} for x in (back, part))
        assert got == want
    assert records.select(from_cell(to_cell(F.col("events")), "array<struct<offset:int,name:string>>").alias("e")).exceptAll(records.select("events")).count() == 0


def test_csv_export_builds_each_record_once_and_splits_a_large_site(spark):
    built = spark.sparkContext.accumulator(0)

    def build(i):
        built.add(1)
        return i, None if i % 50 == 0 else 7 if i % 5 else i % 3, f"{i} " * 20

    records = spark.createDataFrame(spark.sparkContext.parallelize(range(4000), 8).map(build), "corr_id long, hospital_id int, text string")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "8k")
    try:
        back = export_csv(records, "test_csv_once").withColumn("file", F.input_file_name())
        assert built.value == 4000
    finally:
        spark.conf.unset(size)
    assert back.filter("hospital_id = 7").select("file").distinct().count() > 1
    assert back.drop("file").exceptAll(records).count() == 0 < back.filter("hospital_id is null").count()
    assert back.count() == 4000


def test_exported_stays_equal_their_records(spark, odd):
    back = pe.export_stay_csv_job(spark, odd)
    lists = pe.event_lists_job(spark, odd).join(back.select("corr_id"), "corr_id", "left_semi")
    columns = ["corr_id", "diagnoses", "labs", "history", "medications"]
    assert back.select(columns).exceptAll(lists.select(columns)).count() == 0 < back.count() == cohort(spark, odd).count()
    assert back.select("corr_id", "bmi", "ethnicity").exceptAll(cohort(spark, odd).select("corr_id", "bmi", "ethnicity")).count() == 0
