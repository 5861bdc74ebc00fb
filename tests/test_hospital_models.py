"""Models of many hospitals fitted together, compared with each other and with plain calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators import models as md
from carelake.operators.multisite import fit_site_averaged
from carelake.operators.sitemodels import fit_averaged, fit_sites, training_rows
from carelake.plans import hospitals as ph


def examples(spark, sites: int, n: int = 900, seed: int = 1):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 2, (n, 4))
    site = rng.integers(0, sites, n)
    y = rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] * (1 - site % 2) - x[:, 1] - 1)))
    split = np.where(np.arange(n) % 5 < 3, "train", np.where(np.arange(n) % 5 == 3, "val", "test"))
    rows = [(int(i), str(s), str(p), v.tolist(), int(t)) for i, (s, p, v, t) in enumerate(zip(site, split, x, y, strict=True))]
    return spark.createDataFrame(rows, "corr_id long, site string, split string, features array<double>, label int")


def test_each_hospital_gets_its_own_optimum(spark):
    data = examples(spark, 3).unionByName(examples(spark, 1, 5).withColumns({"site": F.lit("one label"), "label": F.lit(0)}))
    fitted = fit_sites(training_rows(data, F.col("site")))
    assert set(fitted) == {"0", "1", "2"}
    for site, w in fitted.items():
        own = data.filter(F.col("site") == site).toPandas()
        x, y = np.c_[np.ones(len(own)), np.stack(own["features"])], own["label"].to_numpy()
        gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - y) + np.append(0, w[1:])
        assert np.abs(gradient).max() < 1e-6
        library = md.fit_logistic(data.filter(F.col("site") == site))
        assert np.abs(np.append(library.intercept, library.coefficients.toArray()) - w).max() < 1e-3


def test_averaging_equals_one_step_size_at_a_time(spark):
    data = examples(spark, 3, 300)
    shared = fit_averaged(training_rows(data, F.col("site")), [0.01, 0.3], rounds=4)
    rows = data.select(F.col("site").cast("int").alias("hospital_id"), F.concat(F.array(F.lit(1.0)), "features").alias("x"), F.col("label").alias("y"))
    for k, rate in enumerate([0.01, 0.3]):
        params, _ = fit_site_averaged(rows, rounds=4, lr=rate)
        assert np.allclose([r["value"] for r in params.filter("round = 4").orderBy("idx").collect()], shared[:, k])


def test_modes_agree_where_there_is_one_hospital(spark):
    found = {(r["site"], r["mode"]): tuple(r)[2:] for r in ph.compare_modes(examples(spark, 1), rounds=2).collect()}
    assert set(found) == {(s, m) for s in ("0", "total") for m in ph.MODES}
    assert found["0", "local"] == pytest.approx(found["0", "central"]) and found["total", "local"] == pytest.approx(found["0", "local"])
    assert {v[0] for v in found.values()} == {180} and found["total", "central"][1] > 0.8


def test_expected_deaths_add_up_and_show_excess(spark):
    data = examples(spark, 1, 3000).withColumn("hospital_id", (F.col("corr_id") % 3).cast("int"))
    more = data.withColumn("label", F.when((F.col("hospital_id") == 2) & (F.col("corr_id") % 4 == 0), 1).otherwise(F.col("label")))
    found = {r["hospital_id"]: r for r in ph.expected_deaths(more).collect()}
    assert sum(r["expected_deaths"] for r in found.values()) == pytest.approx(sum(r["deaths"] for r in found.values()))
    assert found[2]["ratio"] > 1.1 > 1 > found[0]["ratio"] and all(r["n_stays"] == 1000 for r in found.values())
    same = ph.expected_deaths(data.withColumn("label", F.lit(0))).collect()
    assert {(r["deaths"], r["expected_deaths"], r["ratio"]) for r in same} == {(0, None, None)}


def test_jobs_cover_every_hospital(spark, tiny):
    from carelake.plans.cohort import cohort

    sites = {str(r[0]) for r in cohort(spark, tiny).select("hospital_id").distinct().collect()}
    found = ph.training_mode_comparison_job(spark, tiny, rounds=1).collect()
    assert {(r["site"], r["mode"]) for r in found} == {(s, m) for s in sites | {"total"} for m in ph.MODES} and len(found) == 3 * len(sites) + 3
    risk = ph.risk_adjusted_mortality_job(spark, tiny).collect()
    assert {str(r["hospital_id"]) for r in risk} == sites
    assert sum(r["expected_deaths"] for r in risk) == pytest.approx(sum(r["deaths"] for r in risk))
