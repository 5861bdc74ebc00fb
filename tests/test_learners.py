"""Each learner must find a signal planted in made-up rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import functions as F
from carelake.operators import models as md
from carelake.operators.blocks import spread
from carelake.session import cut_lineage


@pytest.fixture(scope="module")
def planted(spark):
    """Only the second of four features decides the label; a twentieth of the labels are flipped."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 4))
    y = (x[:, 1] > 0) ^ (rng.random(400) < 0.05)
    rows = [(i, [float(v) for v in x[i]], int(y[i])) for i in range(400)]
    return spark.createDataFrame(rows, "corr_id long, features array<double>, label int").repartition(2).cache()


def test_a_round_of_stumps_is_one_stage(spark, planted):
    planted.count()
    tracker, stages = spark.sparkContext.statusTracker(), []
    for rounds in (2, 6):
        spark.sparkContext.setJobGroup(f"stumps {rounds}", "")
        assert len(md.fit_adaboost(planted, rounds=rounds)) == rounds
        stages.append(sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(f"stumps {rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages[1] - stages[0] == 4


def test_importances_and_selection_find_the_planted_feature(planted):
    names = ["a", "b", "c", "d"]
    forest = md.fit_forest(planted, 10)
    ranked = md.impurity_importance(forest, names).orderBy("rank").collect()
    assert ranked[0].feature == "b" and abs(sum(r.importance for r in ranked) - 1) < 1e-9
    falls = md.permutation_importance(forest, planted, names, repeats=2)
    assert falls.count() == 8
    chosen = {r.feature: r["rank"] for r in md.select_features(falls, 1).collect()}
    assert chosen == {"b": 1, "hospital_id": None}


def test_projection_matches_principal_components(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3)) * [5, 2, 0.5]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "corr_id long, a double, b double, c double")
    got = np.array([[r.x, r.y] for r in md.project_2d(df, ["a", "b", "c"]).orderBy("corr_id").collect()])
    centred = x - x.mean(0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    axes *= np.sign(axes[np.arange(2), np.abs(axes).argmax(1)])[:, None]
    assert np.allclose(got, centred @ axes.T)


def test_swapped_values_give_the_class_of_the_changed_row(spark, planted):
    model = md.fit_forest(planted, 10)
    forest = md.ForestVotes(model)
    rows = np.random.default_rng(5).normal(size=(40, 4))
    other = np.roll(rows, 1, 0)
    table, changed = rows[:, forest.used], other[:, forest.used]
    said, i, j, after = forest.swaps(table, changed)
    want = {(a, b): said[a] for a in range(40) for b in range(len(forest.used))} | dict(zip(zip(i, j, strict=True), after, strict=True))
    for (a, b), label in want.items():
        row = rows[a].copy()
        row[forest.used[b]] = changed[a, b]
        assert model.predict(DenseVector(row)) == label
    assert all(len(part) == 0 for part in forest.swaps(table, table)[1:])


def test_packed_rows_stay_on_the_same_side_of_every_split(planted):
    forest = md.ForestVotes(md.fit_forest(planted, 10))
    rows = np.array([r.features for r in planted.collect()])
    pairs = pa.array([[{"place": i, "value": v} for i, v in enumerate(row)] for row in rows], pa.list_(pa.struct({"place": pa.int32(), "value": pa.float64()})))
    packed = forest.encode(pairs)
    assert {len(p) for p in packed} == {len(forest.used) * forest.code.itemsize}
    other = forest.decode(pa.array(packed, pa.binary()))
    for j, place in enumerate(forest.used):
        assert all(((rows[:, place] <= t) == (other[:, j] <= t)).all() for t in forest.steps[j])


def test_rows_are_spread_over_the_cores(spark):
    rows = cut_lineage(spark.range(60).coalesce(1))
    assert spread(rows, least=20).rdd.getNumPartitions() == 3 and spread(rows).rdd.getNumPartitions() == 1
    assert sorted(r.id for r in spread(rows, least=20).collect()) == list(range(60))


def test_sparse_vectors_are_made_from_unordered_pairs(spark):
    rows = spark.createDataFrame([(1, [(3, 2.0), (0, 1.0)]), (2, [])], "corr_id long, features array<struct<place:int,value:double>>")
    assert {r.corr_id: r.features for r in md.sparse_vectors(rows, 5).collect()} == {1: Vectors.sparse(5, [0, 3], [1.0, 2.0]), 2: Vectors.sparse(5, [], [])}


def test_boosted_trees_equal_mllib_with_a_pass_for_each_level(spark, planted):
    planted.count()
    tracker, stages = spark.sparkContext.statusTracker(), []
    for rounds in (2, 40):
        spark.sparkContext.setJobGroup(f"boosted {rounds}", "")
        model = md.fit_boosted(planted, rounds=rounds)
        stages.append(sum(len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(f"boosted {rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Three levels a round, and once the sums of the first 32 trees are saved.
    assert stages[1] - stages[0] == 3 * 38 + 1
    other = GBTClassifier(featuresCol="_vec", labelCol="label", maxIter=40, maxDepth=3, stepSize=0.1, seed=42).fit(md.with_vector(planted))
    both = md.score(model, planted).join(md.score(other, planted).select("corr_id", F.col("score").alias("other")), "corr_id")
    assert both.count() == 400 and both.filter("abs(score - other) > 1e-6").count() == 0


def test_a_thousand_bagged_trees_are_fitted_together(spark, planted):
    rows = planted.select("corr_id", "features", F.col("label").cast("double").alias("y"))
    planted.count()
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for trees in (2, 1024):
        spark.sparkContext.setJobGroup(f"forest {trees}", "")
        model = md.fit_regressor(rows, trees=trees, label="y")
        jobs.append(len(tracker.getJobIdsForGroup(f"forest {trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    error = md.predict(model, rows, ["y"]).agg(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0]
    assert error < 0.05
