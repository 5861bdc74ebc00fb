"""Jobs comparing hospitals by models: who profits from training together, and who has more deaths than expected."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import features as ft
from carelake.operators import metrics as mt
from carelake.operators.severity import SEVERITY_FEATURES, TREATMENT_FEATURES
from carelake.operators.sitemodels import fit_averaged, fit_sites, site_scores, training_rows
from carelake.operators.splits import split_patients_by_site
from carelake.plans.features import model_inputs
from carelake.session import cut_lineage
from carelake.sources.store import write_and_read

#: Step sizes tried for the averaged model; the one with the least loss on validation stays is kept.
STEP_SIZES = [0.001, 0.01, 0.1, 1.0]
MODES = ["central", "local", "averaged"]
#: What a hospital can't influence: a patient's age, build and state on arrival.
RISK_FEATURES = ["age", "weight", "height", "bmi", "gender", *[c for c in SEVERITY_FEATURES if c not in TREATMENT_FEATURES]]


def scaled_examples(stays: DataFrame, fitted_on: DataFrame, features: list[str], carry: list[str]) -> DataFrame:
    """``carry``, ``features`` scaled by the medians and ranges of ``fitted_on``, and ``label`` (died)."""
    stats = {r["feature"]: r for r in ft.fit_robust_scaler(ft.to_long(fitted_on, "corr_id", features)).collect()}
    scaled = [(F.col(c).cast("double") - stats[c]["median"]) / stats[c]["scale"] if c in stats and stats[c]["scaled"] else F.col(c).cast("double") for c in features]
    return cut_lineage(stays.select(*carry, F.array(*scaled).alias("features"), F.col("will_die").cast("int").alias("label")))


def compare_modes(examples: DataFrame, rounds: int = 100) -> DataFrame:
    """``site, mode, n, auroc, log_loss`` on the test rows of each hospital and of all (``total``).

    ``examples`` has ``site`` (text), ``split`` (train, val or test), ``features`` and ``label``. ``central`` is one model of all training rows, ``local`` one
    for each hospital, and ``averaged`` the mean of hospitals' models after every round. Where training rows lack a label there is no model and n is 0.
    """
    train, test = examples.filter("split = 'train'"), examples.filter("split = 'test'")
    pooled, apart = training_rows(train, F.lit("all")), training_rows(train, F.col("site"))
    central, local = fit_sites(pooled), fit_sites(apart)
    scored = [site_scores(test, local).withColumn("mode", F.lit("local"))]
    if central:
        scored.append(site_scores(test, {None: central["all"]}).withColumn("mode", F.lit("central")))
        shared = fit_averaged(apart, STEP_SIZES, rounds)
        val = examples.filter("split = 'val'")
        losses = [mt.log_loss(site_scores(val, {None: w})).first()["log_loss"] for w in shared.T]
        best = int(np.argmin([np.inf if x is None else x for x in losses]))
        scored.append(site_scores(test, {None: shared[:, best]}).withColumn("mode", F.lit("averaged")))
    pooled.unpersist()
    apart.unpersist()
    rows = reduce(DataFrame.unionByName, [s.select("site", "mode", "label", "score") for s in scored])
    rows = cut_lineage(rows.unionByName(rows.withColumn("site", F.lit("total"))))
    by = ["site", "mode"]
    sites = examples.select("site").distinct().unionByName(examples.sparkSession.createDataFrame([("total",)], "site string"))
    every = sites.select("site", F.explode(F.array(*map(F.lit, MODES))).alias("mode"))
    return (every.join(mt.auroc(rows, by).select(*by, "n", "auroc"), by, "left").join(mt.log_loss(rows, by).select(*by, "log_loss"), by, "left")
            .select(*by, F.coalesce("n", F.lit(0)).alias("n"), "auroc", "log_loss"))


def training_mode_comparison_job(spark: SparkSession, source_dir: str, rounds: int = 100) -> DataFrame:
    """Death models trained on all stays, on each hospital's own and by averaging, compared on each hospital's test stays; written as a table."""
    inputs = model_inputs(spark, source_dir)
    split = split_patients_by_site(inputs.select("corr_id", "patient_id", "hospital_id")).select("corr_id", "split")
    stays = cut_lineage(inputs.join(split, "corr_id").withColumn("site", F.col("hospital_id").cast("string")))
    examples = scaled_examples(stays, stays.filter("split = 'train'"), ft.MODEL_FEATURES, ["site", "split"])
    return write_and_read(compare_modes(examples, rounds), "training_mode_comparison")


def expected_deaths(examples: DataFrame) -> DataFrame:
    """``hospital_id, n_stays, deaths, expected_deaths, ratio``; expected by a risk model of all stays that doesn't know their hospital."""
    rows = training_rows(examples, F.lit("all"))
    model = fit_sites(rows)
    rows.unpersist()
    scored = site_scores(examples, {None: model["all"]}) if model else examples.withColumn("score", F.lit(None).cast("double"))
    return scored.groupBy("hospital_id").agg(
        F.count("*").alias("n_stays"), F.sum(F.col("label").cast("long")).alias("deaths"), F.sum("score").alias("expected_deaths")).withColumn(
        "ratio", F.try_divide(F.col("deaths").cast("double"), F.col("expected_deaths")))


def risk_adjusted_mortality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths of each hospital against those expected from its patients' age, build and severity; written as a table."""
    stays = cut_lineage(model_inputs(spark, source_dir))
    return write_and_read(expected_deaths(scaled_examples(stays, stays, RISK_FEATURES, ["hospital_id"])), "risk_adjusted_mortality")
