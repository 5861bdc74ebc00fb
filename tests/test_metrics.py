import math

import numpy as np
import pytest
from carelake.operators.multisite import average_site_params


def _scored(spark, scores, labels, site=None):
    site = site or [1] * len(scores)
    rows = [(i, s, int(y), h) for i, (s, y, h) in enumerate(zip(scores, labels, site))]
    return spark.createDataFrame(rows, "corr_id long, score double, label int, hospital_id int")


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_roc(scores, labels):
    thr = sorted(set(scores), reverse=True)
    tps = [sum(1 for s, y in zip(scores, labels) if s >= t and y == 1) for t in thr]
    fps = [sum(1 for s, y in zip(scores, labels) if s >= t and y == 0) for t in thr]
    at = [(0, 0), *zip(tps, fps)]
    step = [(b[0] - a[0], b[1] - a[1]) for a, b in zip(at, at[1:])]
    keep = [i for i in range(len(thr)) if i == len(thr) - 1 or step[i] != step[i + 1]]
    P, N = sum(labels), len(labels) - sum(labels)
    return [(0, None, 0.0, 0.0)] + [(k + 1, thr[i], fps[i] / N, tps[i] / P) for k, i in enumerate(keep)]


def test_average_site_params_worked_example(spark):
    params = spark.createDataFrame([(1, 33, 0, 1.0), (2, 32, 0, 4.0), (3, 5, 0, None)],
                                   "site int, n_rows long, idx int, value double")
    assert average_site_params(params, "uniform").first().value == 2.5
    assert average_site_params(params, "batches", 32).first().value == 2.0
