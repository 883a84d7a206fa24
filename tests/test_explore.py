"""Exploratory statistics against NumPy on small built rows."""

from __future__ import annotations

import math
import random

import numpy as np

from cardwise.operators import explore


def _rows(n=300, seed=2):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        label = 1 if i % 4 == 0 else 0
        out.append((label, round(rnd.lognormvariate(4, 1), 2), rnd.randint(18, 90) if i % 13 else None,
                    rnd.randint(100, 5000), 7))
    out.append((0, None, 30, None, 7))
    return out


SCHEMA = "is_fraud int, amt double, Age int, population int, constant int"


def test_density_matches_numpy(spark):
    rows = _rows()
    got = {(r.is_fraud, r.point): (r.x, r.density) for r in
           explore.density_by_class(spark.createDataFrame(rows, SCHEMA), "amt", "is_fraud", 20).collect()}
    total = sum(1 for r in rows if r[1] is not None)
    for label in (0, 1):
        a = np.array([r[1] for r in rows if r[0] == label and r[1] is not None])
        h = a.std(ddof=1) * len(a) ** -0.2
        xs = np.linspace(a.min() - 3 * h, a.max() + 3 * h, 20)
        dens = np.exp(-0.5 * ((xs[:, None] - a[None, :]) / h) ** 2).sum(axis=1) / (
            math.sqrt(2 * math.pi) * h * total)
        for j in range(20):
            x, d = got[(label, j)]
            assert math.isclose(x, xs[j], rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(d, dens[j], rel_tol=1e-9, abs_tol=1e-15)


def test_box_stats_match_numpy(spark):
    rows = _rows()
    got = {r.is_fraud: r for r in explore.box_stats(spark.createDataFrame(rows, SCHEMA), "Age", "is_fraud").collect()}
    for label in (0, 1):
        a = np.array([r[2] for r in rows if r[0] == label and r[2] is not None])
        q1, med, q3 = np.percentile(a, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        row = got[label]
        assert (row.n, row.q1, row.median, row.q3) == (len(a), q1, med, q3)
        assert row.lower_whisker == a[a >= lo].min() and row.upper_whisker == a[a <= hi].max()
        assert row.outliers == int(((a < lo) | (a > hi)).sum())


def test_scatter_bins_put_the_maximum_in_the_last_bin(spark):
    rows = [(0, 0.0, 0, 0, 7), (0, 10.0, 0, 100, 7), (1, 5.0, 0, 50, 7), (1, None, 0, 3, 7)]
    got = {(r.is_fraud, r.x_bin, r.y_bin): r["count"] for r in
           explore.scatter_bins(spark.createDataFrame(rows, SCHEMA), "population", "amt", "is_fraud", 4).collect()}
    assert got == {(0, 0, 0): 1, (0, 3, 3): 1, (1, 2, 2): 1}


def test_correlation_matrix_matches_numpy_and_handles_constants(spark):
    rows = _rows()
    cols = ["is_fraud", "amt", "Age", "population", "constant"]
    got = {(r.col_a, r.col_b): (r.r, r.pairs) for r in
           explore.correlation_matrix(spark.createDataFrame(rows, SCHEMA), cols).collect()}
    assert len(got) == 25
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            r, n = got[(a, b)]
            assert n == len(pairs)
            if "constant" in (a, b):
                assert r is None
            elif a == b:
                assert r == 1.0
            else:
                x, y = np.array(pairs, dtype=float).T
                assert math.isclose(r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
                assert got[(b, a)][0] == r
    empty = explore.correlation_matrix(spark.createDataFrame([], SCHEMA), cols).collect()
    assert len(empty) == 25 and {(r.r, r.pairs) for r in empty} == {(None, 0)}


def test_per_class_statistics_take_any_number_of_classes(spark):
    df = spark.range(6000).selectExpr("id % 1500 AS c", "CAST(id AS double) AS v")
    assert explore.density_by_class(df, "v", "c", points=2).count() == 3000
    assert explore.box_stats(df, "v", "c").agg({"n": "sum"}).first()[0] == 6000
