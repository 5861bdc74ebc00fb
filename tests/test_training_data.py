import math

import numpy as np
from pyspark.sql import functions as F

from carelake.operators import features as ft
from carelake.operators.multisite import fit_site_averaged
from carelake.operators.splits import drawn_copies, split_patients_by_site
from carelake.plans import features as pf
from carelake.session import output_root


def test_sparse_scaler_matches_quantiles_of_the_full_table(spark):
    rng = np.random.default_rng(3)
    full = {f: rng.integers(-3, 9, 41) * (rng.random(41) < share) * 0.5 for f, share in [("a", 0.9), ("b", 0.5), ("c", 0.1)]}
    full["flag"] = (np.arange(41) % 2).astype(float)
    rows = [(i, f, float(v)) for f, values in full.items() for i, v in enumerate(values) if v]
    fitted = {r.feature: r for r in ft.fit_sparse_scaler(spark.createDataFrame(rows, "corr_id long, feature string, value double"), 41).collect()}
    assert set(fitted) == set(full)
    for f, values in full.items():
        want = np.quantile(values, [0.25, 0.5, 0.75])
        assert np.allclose([fitted[f].q1, fitted[f].median, fitted[f].q3], want)
        assert fitted[f].scaled == (len(set(values)) > 2)


def test_feature_arrays_fill_absent_values(spark):
    long = spark.createDataFrame([(1, "b", 2.0), (1, "z", 9.0), (2, "a", 5.0), (2, "b", 7.0)], "corr_id long, feature string, value double")
    got = {r.corr_id: r.features for r in ft.feature_arrays(long, ["a", "b", "c"], [-1.0, 0.0, 0.5]).collect()}
    assert got == {1: [-1.0, 2.0, 0.5], 2: [5.0, 7.0, 0.5]}


def test_training_data_from_all_encoded_features(spark, small):
    out = pf.prepare_training_data_job(spark, small, trees=10).cache()
    stays = pf.model_inputs(spark, small).select("corr_id", "patient_id", "hospital_id", "will_die")
    sizes = {r.split: r["count"] for r in split_patients_by_site(stays.drop("will_die")).groupBy("split").count().collect()}
    assert {r.split: r["count"] for r in out.filter("copy = 0").groupBy("split").count().collect()} == sizes
    assert out.filter("copy = 0").select("corr_id").distinct().count() == sum(sizes.values())
    positives = out.filter("copy = 0 AND split = 'train' AND label = 1").count()
    assert out.filter("copy > 0").count() == drawn_copies(sizes["train"], positives)
    assert out.filter("copy > 0 AND (label <> 1 OR split <> 'train')").count() == 0

    root = output_root(spark)
    scaler = {r.feature: r for r in spark.read.parquet(f"{root}/training_scaler").collect()}
    chosen = [r.feature for r in spark.read.parquet(f"{root}/selected_features").orderBy("rank").collect()]
    assert len(scaler) > 100 and len(chosen) == 100
    assert {f.split(":")[0] for f in scaler if ":" in f} >= {"diagnosis", "drug", "history", "lab", "onehot"}
    ids = out.filter("copy = 0 AND split = 'train'").select("corr_id")
    counts = pf.feature_table(spark, small).filter("value <> 0").join(ids, "corr_id").groupBy(F.concat_ws(":", "family", "feature").alias("f")).count()
    rare = {r.f for r in counts.filter(F.col("count") < 0.01 * ids.count()).collect() if r.f.startswith("diagnosis")}
    assert rare and rare <= set(scaler)
    train = out.filter("copy = 0 AND split = 'train'").select("features").collect()
    for place, f in enumerate(chosen[:20]):
        if scaler[f].scaled:  # a median of 0 on training rows, not on all rows
            assert math.isclose(np.median([r.features[place] for r in train]), 0.0, abs_tol=1e-9)


def test_history_of_site_averaged_training(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 2))
    rows = [(i % 3, "train" if i % 4 else "test", [1.0, *map(float, v)], int(v[0] > 0)) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, "hospital_id int, split string, x array<double>, y int")
    params, history = fit_site_averaged(data.filter(F.col("split") == "train"), rounds=3, lr=0.5, history=data)
    weights = {0: np.zeros(3)}
    for r in params.collect():
        weights.setdefault(r.round, np.zeros(3))[r.idx] = r.value
    got = {(r.round, r.split): r for r in history.collect()}
    assert set(got) == {(r, s) for r in range(4) for s in ("train", "test")}
    for (rnd, split), r in got.items():
        part = [(np.array(v), y) for _, s, v, y in rows if s == split]
        p = [1 / (1 + math.exp(-weights[rnd] @ v)) for v, _ in part]
        assert r.n == len(part)
        assert math.isclose(r.log_loss, -np.mean([math.log(q if y else 1 - q) for q, (_, y) in zip(p, part)]), rel_tol=1e-9)
        assert math.isclose(r.accuracy, np.mean([(q > 0.5) == y for q, (_, y) in zip(p, part)]))
    assert got[3, "train"].log_loss < got[0, "train"].log_loss


def test_a_round_of_averaging_is_one_pass_unless_a_site_is_very_large(spark):
    rng = np.random.default_rng(2)
    sites = [0] * 30 + [1] * 10 + [2] * 5
    data = spark.createDataFrame([(s, [1.0, *map(float, v)], int(v[0] > 0)) for s, v in zip(sites, rng.normal(size=(45, 2)), strict=True)],
                                 "hospital_id int, x array<double>, y int")
    tracker, jobs, values = spark.sparkContext.statusTracker(), {}, []
    for site_rows in (200_000, 20, 1):
        for rounds in (1, 6):
            group = f"averaging {site_rows} {rounds}"
            spark.sparkContext.setJobGroup(group, "")
            params, _ = fit_site_averaged(data, rounds=rounds, lr=0.5, site_rows=site_rows)
            jobs[site_rows, rounds] = len(tracker.getJobIdsForGroup(group))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        values.append([r["value"] for r in params.orderBy("round", "idx").collect()])
    assert [jobs[s, 6] - jobs[s, 1] for s in (200_000, 20, 1)] == [5, 5 * 6, 5 * 5]
    assert np.allclose(values[0], values[1]) and np.allclose(values[0], values[2])
