"""Fraud follow-up, drift and backtests against brute force, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from cardwise.operators import explore, investigation, metrics, model
from cardwise.operators import relational as rel
from cardwise.operators import transactions as tx

START = dt.datetime(2024, 1, 1)
SCHEMA = "row_id long, cc_num string, merchant string, trans_date_trans_time timestamp_ntz, amt double, is_fraud int"


def _txns(n, seed, frauds=0.5, days=60):
    """One card and one merchant have a third of the rows; some merchants are missing."""
    rnd = random.Random(seed)
    return [(i, rnd.choice(["hot"] * 12 + [f"c{k}" for k in range(24)]), rnd.choice(["shop"] * 8 + [None, " shop", *"abcdefghijklmn"]),
             START + dt.timedelta(hours=rnd.randint(0, 24 * days)), float(rnd.randint(1, 99)), int(rnd.random() < frauds))
            for i in range(n)]


def test_fraud_cases_equal_brute_force(spark):
    # The middle rows make a chain that no two ends of are linked directly, at exactly 24 hours.
    chain = [(1000 + k, f"k{k}", "chain", START + dt.timedelta(days=k), 1.0, 1) for k in range(20)]
    odd = [(2000, None, None, START, 1.0, 1), (2001, None, "x", None, 1.0, 1), (2002, "k99", "chain", START + dt.timedelta(days=21), 1.0, 1)]
    rows = [*_txns(80, 3, days=300), *chain, *odd]
    frauds = [r for r in rows if r[5]]
    case = {r[0]: r[0] for r in frauds}
    changed = True
    while changed:
        changed = False
        for a in frauds:
            for b in frauds:
                near = a[2] is not None and a[2] == b[2] and a[3] and b[3] and abs(a[3] - b[3]) <= dt.timedelta(hours=24)
                if (near or a[1] is not None and a[1] == b[1]) and case[a[0]] > case[b[0]]:
                    case[a[0]], changed = case[b[0]], True
    df = spark.createDataFrame([*rows, *rows[:40]], SCHEMA).repartition(5)
    found = investigation.with_fraud_case(df)
    assert {r.row_id: r.case_id for r in found.collect()} == case
    summary = {r.case_id: r for r in investigation.case_summary(found).collect()}
    assert summary.keys() == set(case.values()) and sum(r.transactions for r in summary.values()) == len(frauds)
    assert (summary[1000].cards, summary[1000].merchants, summary[1000].last_time) == (20, 1, START + dt.timedelta(days=19))
    assert investigation.with_fraud_case(df.filter("is_fraud = 0")).count() == 0


def test_compromise_points_equal_brute_force(spark):
    rows = _txns(300, 5, frauds=0.05)
    first = {}
    for r in rows:
        if r[5]:
            first[r[1]] = min(first.get(r[1], r[3]), r[3])
    visits = [(r[2], r[1], r[1] in first and dt.timedelta(0) < first[r[1]] - r[3] <= dt.timedelta(days=30))
              for r in rows if not r[5] and r[2] is not None]
    overall = sum(v[2] for v in visits) / len(visits)
    df = spark.createDataFrame([*rows, *rows[::3]], SCHEMA).repartition(3)
    got = {r.merchant: tuple(r)[1:] for r in investigation.compromise_points(df).collect()}
    assert got.keys() == {v[0] for v in visits}
    for name, values in got.items():
        own = [v for v in visits if v[0] == name]
        exposed = [v for v in own if v[2]]
        assert values[:4] == (len(own), len({v[1] for v in own}), len(exposed), len({v[1] for v in exposed}))
        assert math.isclose(values[4], len(exposed) / len(own) / overall)
    none = investigation.compromise_points(df.filter("is_fraud = 0"))
    assert {r.lift for r in none.collect()} == {None}


def test_restated_totals_equal_brute_force(spark):
    rnd = random.Random(7)
    # Most rows arrive in the order of their time, some days late; a few days have only late rows.
    rows = [(i, START + dt.timedelta(hours=i // 3 - (rnd.randint(1, 90) if rnd.random() < 0.2 else 0)), float(rnd.randint(1, 50)))
            for i in range(500)]
    want, latest = {}, START
    for _, at, amount in rows:
        latest = max(latest, at)
        day = want.setdefault(at.date(), [0, 0.0, 0, 0.0, None])
        if latest.date() == at.date():
            day[0] += 1
            day[1] += amount
        day[2] += 1
        day[3] += amount
        day[4] = latest.date()
    df = spark.createDataFrame([*rows, *rows[::7]], "row_id long, trans_date_trans_time timestamp_ntz, amt double").orderBy("amt")
    assert {r.date: [*r][1:] for r in tx.daily_totals_restated(df).collect()} == want


def test_value_positions_of_uneven_groups(spark):
    rnd = random.Random(1)
    rows = [(g, v) for g, n in (("a", 400), ("b", 3), (None, 50)) for v in (rnd.choice([None, 0.5, 2.0 ** rnd.randint(-9, 60)]) for _ in range(n))]
    got = {(r.g, r.v): (r["rows"], r.before) for r in
           rel.value_positions(spark.createDataFrame(rows, "g string, v double"), "v", ["g"], blocks=6).collect()}
    assert got == {(g, v): (rows.count((g, v)), sum(h == g and w is not None and w < v for h, w in rows))
                   for g, v in set(rows) if v is not None}


def test_auc_per_group_equals_auc_of_each_group(spark):
    rnd = random.Random(2)
    df = spark.createDataFrame([(k % 3, rnd.randint(0, 1) if k % 3 else 0, rnd.randint(0, 9) / 10) for k in range(200)],
                               "g int, y int, s double")
    got = {r.g: tuple(r)[1:] for r in metrics.roc_auc(df, "y", "s", by=["g"]).collect()}
    assert got == {g: tuple(metrics.roc_auc(df.filter(f"g = {g}"), "y", "s").first()) for g in range(3)}


def test_feature_drift_equals_numpy(spark):
    rnd = random.Random(9)
    rows = [(START + dt.timedelta(days=k), rnd.choice([None, 1.0, 1.0, rnd.random() + k / 100]), None if k < 100 else 5)
            for k in range(180) for _ in range(3)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, moving double, late int")
    got = {(r.month, r.feature): (r["rows"], r.psi) for r in explore.feature_drift(df, ["moving", "late"], "at").collect()}
    assert len(got) == 12
    for place, name in ((1, "moving"), (2, "late")):
        base = [r[place] for r in rows if r[0] < START + dt.timedelta(days=100)]
        values = sorted(v for v in base if v is not None)
        cuts = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)] if values else []
        shares = lambda some: np.maximum(np.bincount([10 if v is None else sum(c < v for c in cuts) for v in some], minlength=11)
                                         / len(some), 0.0001)
        b = shares(base)
        for month in range(1, 7):
            own = [r[place] for r in rows if r[0].month == month]
            m = shares(own)
            assert got[dt.date(2024, month, 1), name][0] == len(own)
            assert math.isclose(got[dt.date(2024, month, 1), name][1], ((m - b) * np.log(m / b)).sum(), abs_tol=1e-12)


def test_backtest_scores_each_month_by_earlier_rows_alone(spark):
    rnd = random.Random(4)
    # January has no fraud, April no row, and the last row lacks a feature.
    rows = [(START + dt.timedelta(days=day), rnd.gauss(3 * fraud, 1), fraud) for day in range(150) if not 91 <= day < 121
            for fraud in ([0, 0] if day < 31 else [0, 0, int(rnd.random() < 0.6)])]
    df = spark.createDataFrame([*rows, (START, None, 1)], "trans_date_trans_time timestamp_ntz, v double, is_fraud int")
    got = {r.month.month: r for r in model.monthly_backtest(df, ["v"]).collect()}
    assert sorted(got) == [2, 3, 5]
    assert got[2].train_frauds == 0 and got[2].test_frauds > 0 and [*got[2]][5:] == [None] * 5
    early = {r.month.month: r for r in model.monthly_backtest(df.filter("month(trans_date_trans_time) < 4"), ["v"]).collect()}
    assert early == {m: got[m] for m in (2, 3)}
    train = model.equal_class_weights(df.filter("v IS NOT NULL AND month(trans_date_trans_time) < 5"))
    fitted = model.train_classifier(train, ["v"], weight="weight")
    scored = model.fraud_probability(fitted, df.filter("month(trans_date_trans_time) = 5"))
    assert [*got[5]][5:9] == [*metrics.confusion_matrix(scored, "is_fraud", "prediction").first()]
    assert got[5].tp + got[5].fn == got[5].test_frauds and got[5].auc > 0.9
    only = model.monthly_backtest(df.filter("month(trans_date_trans_time) = 1"), ["v"])
    assert only.count() == 0 and only.columns == [*got[5].asDict()]
