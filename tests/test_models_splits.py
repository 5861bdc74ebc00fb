import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from carelake.operators import models as md
from carelake.operators import splits as sp
from carelake.operators.multisite import fit_site_averaged
from carelake.operators.neighbours import in_blocks, nearest_neighbours, nearest_pairs


def _points(spark, rows):
    return spark.createDataFrame(rows, "corr_id long, a double, b double, c double")


def _brute_knn(train, query, k):
    out = {}
    for q in query:
        d = sorted((math.dist(q[1:], t[1:]), t[0]) for t in train)
        out[q[0]] = [tid for _, tid in d[:k]]
    return out


def test_neighbours_of_few_or_no_training_rows(spark):
    train = [(i, float(i), 0.0, 1.0) for i in range(3)]
    query = _points(spark, [(9, 1.9, 0.0, 1.0)])
    got = nearest_neighbours(_points(spark, train), query, ["a", "b", "c"], k=5).orderBy("rank").collect()
    assert [r.neighbour_id for r in got] == [2, 1, 0]
    assert nearest_neighbours(_points(spark, train).limit(0), query, ["a", "b", "c"]).count() == 0


def test_exact_neighbours_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    # Coarse values make many exact distance ties; the duplicated rows are on purpose.
    pts = [(i, *map(float, rng.integers(0, 6, 3))) for i in range(300)]
    pts += [(300 + i, *pts[i][1:]) for i in range(20)]
    train, query = pts[:250] + pts[300:], pts[250:300]
    got = nearest_neighbours(_points(spark, train), _points(spark, query), ["a", "b", "c"], k=5, exact=True)
    found = {}
    for r in got.collect():
        found.setdefault(r.corr_id, {})[r.rank] = r.neighbour_id
    want = _brute_knn(train, query, 5)
    assert {q: [found[q][i] for i in range(1, 6)] for q in found} == want


def _numpy_site_average(x, y, site, rounds, steps, lr):
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        copies = []
        for s in sorted(set(site)):
            m = site == s
            ws = w.copy()
            for _ in range(steps):
                p = 1.0 / (1.0 + np.exp(-(x[m] @ ws)))
                ws = ws - lr * (x[m].T @ (p - y[m])) / m.sum()
            copies.append(ws)
        w = np.mean(copies, axis=0)
    return w


def _train_rows(spark, x, y, site):
    rows = [(int(s), [float(v) for v in xi], int(yi)) for xi, yi, s in zip(x, y, site)]
    return spark.createDataFrame(rows, "hospital_id int, x array<double>, y int")


def test_site_averaging_matches_numpy_one_and_two_sites(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([np.ones(60), rng.normal(size=(60, 2))])
    y = (x[:, 1] + rng.normal(size=60) > 0).astype(float)
    for site in (np.ones(60, dtype=int), np.where(np.arange(60) < 20, 1, 2)):
        params, _ = fit_site_averaged(_train_rows(spark, x, y, site), rounds=3, local_steps=2, lr=0.5)
        last = {r.idx: r.value for r in params.filter(F.col("round") == 3).collect()}
        want = _numpy_site_average(x, y, site, 3, 2, 0.5)
        assert np.allclose([last[i] for i in range(3)], want, atol=1e-10)


def test_adaboost_separates_a_threshold_rule(spark):
    rows = [(i, [float(i % 10), float(i % 3)], 1 if i % 10 >= 6 else 0) for i in range(200)]
    train = spark.createDataFrame(rows, "corr_id long, features array<double>, label int")
    stumps = md.fit_adaboost(train, rounds=3, max_bins=9)
    scored = md.adaboost_score(stumps, train, keep=["corr_id", "label"]).collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in scored)


def test_permutation_importance_matches_rescoring_every_row(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, (120, 3)).astype(float)
    rows = [(i, [*map(float, v), 1.0], int(v[0] >= 3)) for i, v in enumerate(x)]
    train = spark.createDataFrame(rows, "corr_id long, features array<double>, label int")
    model = md.fit_forest(train, num_trees=5, max_depth=3)
    got = {(r.feature, r.repeat): r.importance
           for r in md.permutation_importance(model, train, ["a", "b", "c", "same"], repeats=2, seed=1).collect()}
    assert len(got) == 8 and got["same", 0] == got["same", 1] == 0
    for repeat in range(2):
        order = sorted(range(120), key=lambda i: (hashlib.md5(f"1:{repeat}:{i}".encode()).hexdigest(), i))
        for j, name in enumerate("abc"):
            changed = [(i, [rows[order[i]][1][k] if k == j else v for k, v in enumerate(f)], y) for i, f, y in rows]
            both = [md.score(model, spark.createDataFrame(r, train.schema)).toPandas() for r in (rows, changed)]
            before, after = (((s.score > 0.5) == (s.label == 1)).mean() for s in both)
            assert math.isclose(got[name, repeat], before - after, abs_tol=1e-9)


def test_patient_split_keeps_patients_whole(spark):
    rows = [(i, f"p{i // 3}", i % 4) for i in range(120)]
    stays = spark.createDataFrame(rows, "corr_id long, patient_id string, hospital_id int")
    out = sp.split_patients_by_site(stays)
    per_patient = out.groupBy("patient_id").agg(F.countDistinct("split").alias("k"))
    assert per_patient.filter("k > 1").count() == 0 and out.count() == 120


def test_equal_shards_and_oversampling_counts(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(103)]
    df = spark.createDataFrame(rows, "corr_id long, label int")
    shards = sp.equal_shards(df, 10).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in shards) == [10] * 10
    over = sp.oversample_positives(df, "label")
    p = sum(1 for _, y in rows if y == 1)
    assert over.count() == 103 + (103 // 2 - p)
    assert over.filter("copy > 0 AND label <> 1").count() == 0


def test_regression_leaderboard_ranks_by_mse_with_mean_baseline(spark, tiny):
    from carelake.plans import models as pm

    board = pm.regression_leaderboard_job(spark, tiny, trees=5, rounds=5).collect()
    assert sorted(r.model for r in board) == ["boosted", "forest", "linear", "training_mean", "tree"]
    ordered = sorted(board, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == [1, 2, 3, 4, 5]
    assert all(a.mse <= b.mse for a, b in zip(ordered, ordered[1:]))
    train, test, _ = pm._regression_data(spark, tiny)
    m = np.mean([r[0] for r in train.select("length_of_icu").collect()])
    y = np.array([r[0] for r in test.select("length_of_icu").collect()])
    baseline = next(r for r in board if r.model == "training_mean")
    assert baseline.n == len(y)
    assert math.isclose(baseline.mse, float(np.mean((y - m) ** 2)), rel_tol=1e-9)
    assert math.isclose(baseline.mae, float(np.mean(np.abs(y - m))), rel_tol=1e-9)


def _pair_auroc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y != 1]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_site_averaged_evaluation_against_brute_force(spark, tiny):
    from carelake.plans import models as pm

    rounds = 3
    got = {(r.split, r.site): r for r in pm.site_averaged_evaluation_job(spark, tiny, rounds=rounds).collect()}
    rows = pm._site_training_rows(spark, tiny)
    params, _ = fit_site_averaged(rows.filter(F.col("split") == "train"), rounds=rounds, local_steps=5, lr=0.001)
    w = np.array([r.value for r in params.filter(F.col("round") == rounds).orderBy("idx").collect()])
    groups = {}
    for r in rows.select("split", "hospital_id", "x", "y").collect():
        p = 1.0 / (1.0 + math.exp(-float(np.dot(w, r.x))))
        for site in (str(r.hospital_id), "total"):
            groups.setdefault((r.split, site), []).append((int(r.y), p))
    assert set(got) == set(groups)
    for key, pairs in groups.items():
        labels, scores = [y for y, _ in pairs], [p for _, p in pairs]
        row = got[key]
        assert row.n == len(pairs)
        want = _pair_auroc(labels, scores)
        assert (row.auroc is None) if want is None else math.isclose(row.auroc, want, rel_tol=1e-9)
        clipped = [min(max(p, 1e-15), 1 - 1e-15) for p in scores]
        loss = -np.mean([y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in zip(labels, clipped)])
        assert math.isclose(row.log_loss, loss, rel_tol=1e-9)


def test_approx_neighbours_recall_against_exact_search(spark, small):
    from carelake.plans import models as pm

    approx = pm.approx_neighbours_job(spark, small).collect()
    exact = nearest_neighbours(*_neighbour_sides(spark, small), ["age", "weight", "height", "bmi",
                                                                    "length_of_stay", "length_of_icu"],
                                  k=5, exact=True).collect()
    kth = {}
    for r in exact:
        kth[r.corr_id] = max(kth.get(r.corr_id, 0.0), r.distance)
    by_query = {}
    for r in approx:
        by_query.setdefault(r.corr_id, []).append(r)
    assert set(by_query) == set(kth)
    # A returned neighbour counts when it is no farther than the exact fifth one (ties count).
    shares = [sum(r.distance <= kth[q] + 1e-12 for r in rows) / len(rows) for q, rows in by_query.items()]
    assert sum(shares) / len(shares) >= 0.8


def _neighbour_sides(spark, folder):
    from carelake.plans import models as pm
    from carelake.session import cut_lineage

    space = cut_lineage(pm._robust_space(spark, folder).join(pm._los_split(spark, folder), "corr_id"))
    return space.filter(F.col("split") == "train"), space.filter(F.col("split") != "train")


def test_a_block_gives_few_rows_for_each_query(spark):
    rows = spark.range(500).selectExpr("id", "0L as cell", "array(cast(id % 7 as double)) as x")
    blocks = in_blocks(rows, "id", "x", "found", most=100).collect()
    assert len(blocks) == 5 and sorted(r["id"] for b in blocks for r in b.found) == list(range(500))
    row, place, distance = nearest_pairs(np.array([[0.0], [9.0]]), np.array([[3.0], [1.0], [1.0], [5.0]]), 2)
    assert sorted(zip(row, place, distance, strict=True)) == [(0, 1, 1), (0, 2, 1), (1, 0, 6), (1, 3, 4)]
