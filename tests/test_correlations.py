import numpy as np
import pytest

from carelake.operators import correlations as corr
from carelake.plans import correlations as pc
from carelake.session import cut_lineage
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (pc.pearson_correlations_job, pc.PEARSON_CORRELATIONS_SQL),
    (pc.spearman_correlations_job, pc.SPEARMAN_CORRELATIONS_SQL),
    (pc.outcome_correlations_job, pc.OUTCOME_CORRELATIONS_SQL),
], ids=["pearson", "spearman", "outcome_top"])
def test_correlations_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _mean_ranks(v):
    order = np.argsort(v, kind="stable")
    ranks = np.empty(len(v))
    ranks[order] = np.arange(1, len(v) + 1)
    for u in np.unique(v):
        m = v == u
        ranks[m] = ranks[m].mean()
    return ranks


def test_spearman_against_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 4, 40).astype(float)
    b = rng.normal(size=40).round(1)
    y = a * 0.5 + rng.normal(size=40)
    const = np.ones(40)
    df = spark.createDataFrame([(i, float(a[i]), float(b[i]), float(y[i]), 1.0) for i in range(40)],
                               "k long, a double, b double, y double, c double")
    got = {(r.feature, r.target): r.r for r in corr.spearman(df, "k", ["a", "b", "c"], ["y"]).collect()}
    for name, col in [("a", a), ("b", b)]:
        want = np.corrcoef(_mean_ranks(col), _mean_ranks(y))[0, 1]
        assert abs(got[(name, "y")] - want) < 1e-9
    assert got[("c", "y")] is None and const.std() == 0


def test_mean_ranks_keep_odd_rows(spark):
    rows = [(1, 5.0, 0.0), (2, None, 3.0), (3, 7.0, 0.0), (3, 7.0, 0.0), (None, 1.0, 9.0), (4, None, None), (5, float("nan"), -0.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    for gather in (False, True):
        ranks = corr.mean_ranks(df, "k", ["a", "b"], gather)
        assert {r.k: (r.a, r.b) for r in ranks.collect()} == {1: (4.0, 3.5), 2: (None, 6.0), 3: (5.5, 3.5), None: (3.0, 7.0), 5: (7.0, 3.5)}


def test_spearman_moves_ranks_to_their_key_once_and_saves_them(spark, monkeypatch):
    df = spark.createDataFrame([(1, 5.0, 0.0), (2, 4.0, 3.0)], "k long, a double, b double")
    plans = []
    monkeypatch.setattr(corr, "cut_lineage", lambda ranks: plans.append(ranks._jdf.queryExecution().executedPlan().toString()) or cut_lineage(ranks))
    monkeypatch.setattr(corr, "pearson", lambda ranks, *_: ranks)
    ranks = corr.spearman(df, "k", ["a"], ["b"])
    assert plans[-1].count("hashpartitioning(k#") == 1
    assert "Exchange" not in ranks._jdf.queryExecution().executedPlan().toString()


def test_top_correlated_orders_by_absolute_value_then_name(spark):
    rows = [("x", "t", 0.5), ("a", "t", -0.5), ("b", "t", None), ("c", "t", 0.9), ("t", "t", 1.0)]
    df = spark.createDataFrame(rows, "feature string, target string, r double")
    got = [(r.rank, r.feature) for r in corr.top_correlated(df, 3).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "x")]
