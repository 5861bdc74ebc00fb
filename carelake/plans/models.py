"""Jobs fitting, scoring and comparing models of ICU outcomes.

Classifiers predict in-hospital death from the filled base features, gender
and the 24 severity inputs, trained on the 'train' stays of the per-hospital
patient split and scored on its 'test' stays. Tree and round counts are
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import features as ft
from carelake.operators import metrics as mt
from carelake.operators import models as md
from carelake.operators import splits as sp
from carelake.operators.blocks import spread
from carelake.operators.manifold import project_curved
from carelake.operators.multisite import fit_site_averaged, logistic_score
from carelake.operators.neighbours import nearest_neighbours, weighted_vote
from carelake.operators.profiles import largest_site
from carelake.operators.rounds import BoostedStumps, BoostedTrees, measure_rounds
from carelake.plans.features import model_inputs, scaled_base_features, fill_and_clip_job
from carelake.session import cut_lineage
from carelake.sources.store import write_and_read

FEATURES = ft.MODEL_FEATURES


def classifier_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Examples with the per-hospital patient split, cached for repeated fits."""
    inputs = model_inputs(spark, source_dir)
    split = sp.split_patients_by_site(inputs.select("corr_id", "patient_id", "hospital_id")).select("corr_id", "split")
    ex = ft.assemble_examples(inputs.join(split, "corr_id"), FEATURES, "will_die", carry=["hospital_id", "split"])
    return spread(cut_lineage(ex.withColumn("label", F.col("label").cast("int"))))


def _train_test(spark, source_dir):
    ex = classifier_examples(spark, source_dir)
    return ex.filter(F.col("split") == "train"), ex.filter(F.col("split") == "test")


def forest_classifier_job(spark: SparkSession, source_dir: str, num_trees: int = 100) -> DataFrame:
    """Random forest (100 trees, 0.8 row samples, seed 42) death scores on test stays."""
    train, test = _train_test(spark, source_dir)
    model = md.fit_forest(train, num_trees=num_trees, subsample=0.8, seed=42)
    return md.score(model, test).select("corr_id", "label", "score")


def logistic_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 logistic regression death scores on test stays."""
    train, test = _train_test(spark, source_dir)
    return md.score(md.fit_logistic(train, 4000), test).select("corr_id", "label", "score")


def boosted_classifier_job(spark: SparkSession, source_dir: str, rounds: int = 512) -> DataFrame:
    """Gradient-boosted trees (depth 3, step 0.1) death scores on test stays."""
    train, test = _train_test(spark, source_dir)
    return md.score(md.fit_boosted(train, rounds=rounds), test).select("corr_id", "label", "score")


def adaboost_classifier_job(spark: SparkSession, source_dir: str, rounds: int = 512) -> DataFrame:
    """Boosted decision stumps death scores on test stays."""
    train, test = _train_test(spark, source_dir)
    stumps = md.fit_adaboost(train, rounds=rounds)
    return md.adaboost_score(stumps, test, keep=["corr_id", "label"])


def boosted_metrics_by_round_job(spark: SparkSession, source_dir: str, rounds: int = 512) -> DataFrame:
    """Metrics of the two boosted death models after every round, on training, validation and test stays; written as a table.

    Shows where more rounds stop helping. Each model is fitted once; its shorter forms are read off it.
    """
    examples = classifier_examples(spark, source_dir)
    train = examples.filter("split = 'train'")
    models = {"boosted": BoostedTrees(spark, md.fit_boosted(train, rounds=rounds)), "adaboost": BoostedStumps(md.fit_adaboost(train, rounds=rounds))}
    parts = [measure_rounds(m, examples).select(F.lit(name).alias("model"), "*") for name, m in models.items()]
    table = parts[0].unionByName(parts[1])
    return write_and_read(table, "boosted_metric_history")


def linear_svm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear hinge-loss classifier margins on test stays."""
    train, test = _train_test(spark, source_dir)
    return md.score(md.fit_linear_svm(train), test, kind="raw").select("corr_id", "label", "score")


def _standardise(train: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Scale feature arrays by the training mean and deviation (one aggregate)."""
    d = len(train.select("features").first()[0])
    row = train.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(d)],
                    *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(d)]).first()
    means = F.array(*[F.lit(float(row[f"m{i}"] or 0.0)) for i in range(d)])
    stds = F.array(*[F.lit(float(row[f"s{i}"] or 1.0) or 1.0) for i in range(d)])
    scale = F.zip_with(F.zip_with("features", means, lambda x, m: x - m), stds, lambda x, s: x / s)
    return [df.withColumn("features", scale) for df in (train, *others)]


def mlp_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hidden-layer sigmoid network: class probabilities on test stays."""
    train, test = _train_test(spark, source_dir)
    train, test = _standardise(train, test)
    scored = md.score(md.fit_mlp(train), test)
    return scored.select("corr_id", "label", F.col("probs")[0].alias("p0"), F.col("probs")[1].alias("p1"), "score")


def central_classifier_benchmark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neural death classifier trained on all hospitals but the largest;
    threshold chosen on its validation half, metrics reported per split and
    written as a metric table."""
    inputs = model_inputs(spark, source_dir)
    held = largest_site(inputs)
    split = sp.leave_site_out(inputs.select("corr_id", "hospital_id", "will_die"), held, "will_die")
    ex = ft.assemble_examples(inputs.join(split.select("corr_id", "split"), "corr_id"), FEATURES, "will_die",
                              carry=["hospital_id", "split"]).withColumn("label", F.col("label").cast("int"))
    train = ex.filter(F.col("split") == "train")
    rest = ex.filter(F.col("split") != "train")
    train, rest = _standardise(train, rest)
    model = md.fit_mlp(train)
    scored = cut_lineage(md.score(model, rest, keep=["corr_id", "label", "split"]))
    val = scored.filter(F.col("split") == "val")
    thr_row = mt.threshold_at_recall(mt.roc_points(val), 0.9).first()
    thr = thr_row["threshold"] if thr_row else None
    by = ["split"]
    area = mt.auroc(scored, by).select("split", "n", "auroc")
    conf = mt.confusion_metrics(scored, thr, by).select("split", "recall", "precision", "accuracy")
    table = area.join(conf, "split").select("split", "n", "auroc", F.lit(thr).cast("double").alias("threshold"),
                                            "recall", "precision", "accuracy")
    return write_and_read(table, "central_classifier_metrics")


def _leaderboard_scores(spark, source_dir, rounds) -> dict[str, DataFrame]:
    train, test = _train_test(spark, source_dir)
    std_train, std_test = _standardise(train, test)
    return {
        "forest_classifier": md.score(md.fit_forest(train, 100), test),
        "logistic_classifier": md.score(md.fit_logistic(train), test),
        "boosted_classifier": md.score(md.fit_boosted(train, rounds), test),
        "adaboost_classifier": md.adaboost_score(md.fit_adaboost(train, rounds), test),
        "linear_svm": md.score(md.fit_linear_svm(train), test, kind="raw"),
        "mlp_classifier": md.score(md.fit_mlp(std_train), std_test),
    }


def model_leaderboard_job(spark: SparkSession, source_dir: str, rounds: int = 512) -> DataFrame:
    """One metrics row per classifier on the same test stays, best AUROC first."""
    scores = _leaderboard_scores(spark, source_dir, rounds)
    allm = None
    for name, s in scores.items():
        part = s.select(F.lit(name).alias("model"), "corr_id", "label", "score")
        allm = part if allm is None else allm.unionByName(part)
    allm = cut_lineage(allm)
    by = ["model"]
    area = mt.auroc(allm, by).select("model", "auroc")
    thr = mt.threshold_at_recall(mt.roc_points(allm, by), 0.9, by)
    conf = mt.confusion_metrics(allm, thr, by).select("model", "recall", "precision", "accuracy")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc_nulls_last("auroc"), F.asc("model"))
    return area.join(conf, "model").withColumn("rank", F.row_number().over(w))


def _robust_space(spark, source_dir) -> DataFrame:
    """Cohort stays with robust-scaled base features, ICU hours and death label."""
    scaled = scaled_base_features(spark, source_dir)
    filled = fill_and_clip_job(spark, source_dir).select("corr_id", F.col("length_of_icu").alias("y"))
    return scaled.join(filled, "corr_id")


def _los_split(spark, source_dir):
    from carelake.plans.splits import leave_one_site_out
    return leave_one_site_out(spark, source_dir).select("corr_id", "split")


def knn_los_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICU hours of held-out stays predicted as the mean of the 5 nearest training stays."""
    space = cut_lineage(_robust_space(spark, source_dir).join(_los_split(spark, source_dir), "corr_id"))
    train = space.filter(F.col("split") == "train")
    queries = space.filter(F.col("split") != "train")
    nn = nearest_neighbours(train, queries, ft.BASE_FEATURES, k=5, exact=True)
    ys = train.select(F.col("corr_id").alias("neighbour_id"), F.col("y").alias("_ny"))
    pred = nn.join(ys, "neighbour_id").groupBy("corr_id").agg(F.avg("_ny").alias("prediction"))
    return queries.select("corr_id", "y").join(pred, "corr_id", "left")


def knn_death_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Death of held-out stays by a distance-weighted vote of the 3 nearest training stays."""
    labels = model_inputs(spark, source_dir).select("corr_id", F.col("will_die").cast("int").alias("label"))
    space = scaled_base_features(spark, source_dir).join(_los_split(spark, source_dir), "corr_id").join(labels, "corr_id")
    space = cut_lineage(space)
    train, queries = space.filter(F.col("split") == "train"), space.filter(F.col("split") != "train")
    votes = weighted_vote(nearest_neighbours(train, queries, ft.BASE_FEATURES, k=3),
                          train.select(F.col("corr_id").alias("neighbour_id"), "label"))
    return queries.select("corr_id", "label").join(votes, "corr_id", "left").withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def approx_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5 nearest training stays of each held-out stay."""
    space = cut_lineage(_robust_space(spark, source_dir).join(_los_split(spark, source_dir), "corr_id"))
    train = space.filter(F.col("split") == "train")
    queries = space.filter(F.col("split") != "train")
    return nearest_neighbours(train, queries, ft.BASE_FEATURES, k=5, exact=False)


def _regression_data(spark, source_dir):
    inputs = model_inputs(spark, source_dir)
    split = sp.split_patients_by_site(inputs.select("corr_id", "patient_id", "hospital_id")).select("corr_id", "split")
    feats = [c for c in FEATURES if c not in ("length_of_icu", "length_of_stay")]
    ex = ft.assemble_examples(inputs.join(split, "corr_id"), feats, "will_die", carry=["split", "length_of_icu"])
    stats = ft.fit_target_scaler(ex, "length_of_icu").first().asDict()
    ex = spread(cut_lineage(ft.scale_target(ex, "length_of_icu", stats, out="target")))
    return ex.filter(F.col("split") == "train"), ex.filter(F.col("split") == "test"), stats


def tree_regressor_los_job(spark: SparkSession, source_dir: str, kind: str = "forest", trees: int = 1024) -> DataFrame:
    """Forest (all features per split) regression of standardised ICU hours, in hours."""
    train, test, stats = _regression_data(spark, source_dir)
    model = md.fit_regressor(train, kind=kind, trees=trees)
    pred = md.predict(model, test, ["corr_id", "length_of_icu"])
    return pred.select("corr_id", F.col("length_of_icu").alias("y"),
                       ft.unscale_target(F.col("prediction"), stats).alias("prediction"))


def linear_regressor_los_job(spark: SparkSession, source_dir: str, kind: str = "linear", rounds: int = 1024) -> DataFrame:
    """L2 linear (or, with ``kind='boosted'``, boosted) regression of standardised ICU hours, in hours."""
    train, test, stats = _regression_data(spark, source_dir)
    model = md.fit_regressor(train, kind=kind, rounds=rounds)
    pred = md.predict(model, test, ["corr_id", "length_of_icu"])
    return pred.select("corr_id", F.col("length_of_icu").alias("y"),
                       ft.unscale_target(F.col("prediction"), stats).alias("prediction"))


def regression_leaderboard_job(spark: SparkSession, source_dir: str, trees: int = 1024, rounds: int = 1024) -> DataFrame:
    """One row of error measures per ICU-hours regressor, lowest mse first.

    The forest, single tree, L2 linear and boosted regressors are fitted on
    the same 'train' stays and scored on the same 'test' stays, next to the
    baseline that predicts the mean training ICU hours for every stay.
    """
    from pyspark.sql import Window

    train, test, stats = _regression_data(spark, source_dir)
    mean_y = train.agg(F.avg("length_of_icu")).first()[0]
    parts = [test.select(F.lit("training_mean").alias("model"), "corr_id", F.col("length_of_icu").alias("y"),
                         F.lit(mean_y).cast("double").alias("prediction"))]
    fits = [("forest", {"kind": "forest", "trees": trees}), ("tree", {"kind": "tree"}),
            ("linear", {"kind": "linear"}), ("boosted", {"kind": "boosted", "rounds": rounds})]
    for name, kw in fits:
        pred = md.predict(md.fit_regressor(train, **kw), test, ["corr_id", "length_of_icu"])
        parts.append(pred.select(F.lit(name).alias("model"), "corr_id", F.col("length_of_icu").alias("y"),
                                 ft.unscale_target(F.col("prediction"), stats).alias("prediction")))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored = cut_lineage(scored)
    board = mt.regression_metrics(scored, by=["model"])
    w = Window.orderBy(F.asc_nulls_last("mse"), F.asc("model"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def impurity_importance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features ranked by the death forest's impurity importances."""
    train, _ = _train_test(spark, source_dir)
    return md.impurity_importance(md.fit_forest(train, 100), FEATURES)


def permutation_importance_job(spark: SparkSession, source_dir: str, repeats: int = 10) -> DataFrame:
    """Fall in training accuracy of the death forest per shuffled feature and repeat."""
    train, _ = _train_test(spark, source_dir)
    return md.permutation_importance(md.fit_forest(train, 100), train, FEATURES, repeats=repeats, seed=42)


def select_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred best features by mean permutation importance, plus the hospital id."""
    return md.select_features(permutation_importance_job(spark, source_dir), 100)


def project_2d_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two principal-component coordinates per cohort stay, with the death label."""
    scaled = scaled_base_features(spark, source_dir)
    labels = model_inputs(spark, source_dir).select("corr_id", F.col("will_die").alias("label"))
    return md.project_2d(scaled.join(labels, "corr_id"), ft.BASE_FEATURES, carry=["label"])


def manifold_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place in a plane for every cohort stay that keeps similar stays together, in curved groups too, with the death label."""
    scaled = cut_lineage(scaled_base_features(spark, source_dir))
    labels = model_inputs(spark, source_dir).select("corr_id", F.col("will_die").cast("int").alias("label"))
    return project_curved(scaled, ft.BASE_FEATURES).join(labels, "corr_id")


def _site_training_rows(spark, source_dir):
    space = _robust_space(spark, source_dir).drop("y")
    split = _los_split(spark, source_dir)
    labels = model_inputs(spark, source_dir).select("corr_id", "hospital_id", F.col("will_die").alias("y"))
    x = F.array(F.lit(1.0), *[F.col(c) for c in ft.BASE_FEATURES])
    return cut_lineage(space.join(split, "corr_id").join(labels, "corr_id").select(
        "corr_id", "hospital_id", "split", x.alias("x"), "y"))


def site_averaged_training_job(spark: SparkSession, source_dir: str, rounds: int = 100) -> DataFrame:
    """Logistic death model fitted by per-hospital local steps and averaging;
    parameters after every round."""
    rows = _site_training_rows(spark, source_dir)
    params, _ = fit_site_averaged(rows.filter(F.col("split") == "train"), rounds=rounds, local_steps=5, lr=0.001)
    return params


def site_averaged_evaluation_job(spark: SparkSession, source_dir: str, rounds: int = 100,
                                 recall: float = 0.9) -> DataFrame:
    """How the site-averaged death model does on every hospital it trained on
    and on the held-out one.

    The model of :func:`site_averaged_training_job` after ``rounds`` rounds
    scores every stay of the leave-one-hospital-out split. One row per
    (split, hospital) and one pooled row per split (site 'total'): n, AUROC,
    the split's own recall-``recall`` threshold, recall, precision and
    accuracy at it, and log loss.
    """
    rows = _site_training_rows(spark, source_dir)
    params, _ = fit_site_averaged(rows.filter(F.col("split") == "train"), rounds=rounds, local_steps=5, lr=0.001)
    last = params.filter(F.col("round") == rounds).orderBy("idx").select("value").collect()
    w = [r["value"] for r in last]
    scored = rows.select("split", "hospital_id", F.col("y").cast("int").alias("label"), logistic_score(w).alias("score"))
    return mt.evaluate_sites(scored, "hospital_id", recall, ["split"]).select(
        "split", "site", "n", "auroc", "threshold", "recall", "precision", "accuracy", "log_loss")


def metric_history_job(spark: SparkSession, source_dir: str, rounds: int = 100) -> DataFrame:
    """Loss and accuracy of the site-averaged model per round and split while it trains."""
    rows = _site_training_rows(spark, source_dir)
    _, history = fit_site_averaged(rows.filter(F.col("split") == "train"), rounds=rounds, local_steps=5, lr=0.001,
                                   history=rows)
    return history
