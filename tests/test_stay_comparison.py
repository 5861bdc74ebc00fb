"""Neighbour votes, log scales, shifted lab values, curved groups in a plane, and metrics after each boosting round."""

import numpy as np
import pytest
from carelake.operators.manifold import LandmarkMap, project_curved
from carelake.operators.neighbours import weighted_vote
from carelake.plans import features as pf
from carelake.plans import models as pm
from tests.oracle import assert_matches_sql


def test_votes_by_hand(spark):
    near = [(1, 10, 1.0), (1, 11, 2.0), (1, 12, 4.0), (2, 10, 0.0), (2, 11, 0.0), (2, 12, 1e-300), (3, 12, 1e-320)]
    labels = spark.createDataFrame([(10, 0), (11, 1), (12, 1)], "neighbour_id long, label int")
    found = weighted_vote(spark.createDataFrame(near, "corr_id long, neighbour_id long, distance double"), labels)
    assert {r["corr_id"]: round(r["score"], 6) for r in found.collect()} == {1: 0.428571, 2: 0.5, 3: 1.0}


def test_death_votes_match_plain_search(spark, tiny):
    found = {r["corr_id"]: r for r in pm.knn_death_classifier_job(spark, tiny).collect()}
    split = dict(pm._los_split(spark, tiny).collect())
    labels = {r["corr_id"]: r["will_die"] for r in pf.model_inputs(spark, tiny).collect()}
    at = {r["corr_id"]: np.array(r[1:]) for r in pf.scaled_base_features(spark, tiny).collect()}
    assert set(found) == {i for i in split if split[i] != "train"}
    for i, row in found.items():
        near = sorted((float(np.sqrt(((at[i] - at[j]) ** 2).sum())), j) for j in at if split[j] == "train")[:3]
        votes = [(1 / d, labels[j]) for d, j in near] if near[0][0] else [(1, labels[j]) for d, j in near if d == 0]
        score = sum(w * y for w, y in votes) / sum(w for w, _ in votes)
        assert row["score"] == pytest.approx(score) and row["prediction"] == (score > 0.5) and row["label"] == labels[i]


@pytest.mark.parametrize("source", ["odd", "tiny"])
def test_log_scaled_lengths(spark, request, source):
    source = request.getfixturevalue(source)
    assert_matches_sql(pf.log_scale_lengths_job(spark, source), source, pf.LOG_SCALE_LENGTHS_SQL)


def _share_between(features: np.ndarray, plane: np.ndarray) -> float:
    """Mean share of rows that lie nearer in the plane than the nearest one by features."""
    shares = []
    for i in range(len(features)):
        by_features, in_plane = (((x - x[i]) ** 2).sum(1) for x in (features, plane))
        by_features[i] = in_plane[i] = np.inf
        shares.append((in_plane < in_plane[by_features.argmin()]).mean())
    return float(np.mean(shares))


def test_stays_keep_their_neighbours(spark, small):
    found = {r["corr_id"]: (r["x"], r["y"]) for r in pm.manifold_projection_job(spark, small).collect()}
    scaled = pf.scaled_base_features(spark, small).collect()
    assert len(found) == len(scaled)
    plane = np.array([found[r["corr_id"]] for r in scaled])
    assert np.isfinite(plane).all()
    assert _share_between(np.array([r[1:] for r in scaled]), plane) < 0.1


@pytest.mark.parametrize("inner", [500, 1000])
def test_rings_come_apart(spark, inner):
    rng = np.random.default_rng(inner)
    turn, wide = rng.uniform(0, 2 * np.pi, 2000), np.where(np.arange(2000) < inner, 1, 3) * rng.uniform(0.97, 1.03, 2000)
    rows = [(i, float(a), float(b), 0.0) for i, (a, b) in enumerate(zip(wide * np.cos(turn), wide * np.sin(turn), strict=True))]
    found = project_curved(spark.createDataFrame(rows, "corr_id long, a double, b double, c double"), ["a", "b", "c"]).toPandas().sort_values("corr_id")
    x = found["x"].to_numpy()
    assert x[:inner].max() < x[inner:].min() or x[inner:].max() < x[:inner].min()


@pytest.mark.parametrize("n", [1, 2, 3])
def test_few_landmarks(n):
    plane = LandmarkMap(np.eye(3)[:n]).place(np.array([[0.0, 0, 0], [0, 0, 0], [5, 1, 0]]))
    assert np.isfinite(plane).all() and (plane[0] == plane[1]).all()
