"""Custom operators against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cardwise.operators import metrics
from cardwise.operators import relational as rel
from cardwise.operators import transactions as tx

TS = "trans_date_trans_time"
BASE = dt.datetime(2023, 1, 1)


def _random_events(n, seed, null_every=17, copy_every=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = None if i % null_every == 5 else BASE + dt.timedelta(seconds=rnd.randint(0, 10 * 86400))
        rows.append((i, ts))
        if i % copy_every == 3:
            rows.append((i, ts))
    return rows


def test_late_arrivals_match_brute_force_across_blocks(spark):
    rows = _random_events(400, seed=1)
    df = spark.createDataFrame(rows, f"row_id long, {TS} timestamp_ntz").repartition(3)
    got = {r["row_id"]: (r["seen_before"], r["late_seconds"]) for r in
           tx.late_arrivals(df, 3600, blocks=8).collect()}
    expected, seen = {}, None
    for row_id, ts in sorted(set(rows), key=lambda r: r[0]):
        if ts is not None and seen is not None and (seen - ts).total_seconds() >= 3600:
            expected[row_id] = (seen, int((seen - ts).total_seconds()))
        if ts is not None:
            seen = ts if seen is None else max(seen, ts)
    assert got == expected and expected


def test_asof_attach_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up cards and holder records for the test; card "hot" holds most rows.
    versions = []
    for card in ["hot", "b", "c"]:
        for k in range(4):
            stamp = BASE + dt.timedelta(days=rnd.randint(-40, 80))
            versions.append((card, stamp, f"city{k}", f"job{k}"))
    versions.append(versions[0])
    versions.append(("hot", versions[1][1], "tied-city", "tied-job"))
    versions = [(*v, "street") for v in versions]
    # Same stamp, city and job as another version; only the street differs.
    versions.append((*versions[2][:4], "other street"))
    txns = []
    for i in range(300):
        card = "hot" if i % 3 else rnd.choice(["b", "c", "none"])
        ts = None if i % 50 == 0 else BASE + dt.timedelta(days=rnd.uniform(-50, 100))
        txns.append((i, f"t{i}", card, ts, float(i)))
    tdf = spark.createDataFrame(txns, f"row_id long, trans_num string, cc_num string, {TS} timestamp_ntz, amt double")
    vdf = spark.createDataFrame(versions, "cc_num string, last_updated timestamp_ntz, city string, "
                                          "job string, street string")
    got = sorted(
        (r["row_id"], r["version_time"], r["holder_city"]) for r in tx.asof_attach(
            tdf, vdf, "cc_num", TS, "last_updated", [("city", "holder_city"), ("job", "holder_job")],
            ["row_id", "trans_num", "cc_num", TS, "amt"], bucket_days=7).collect())
    distinct = set(versions)
    expected = []
    for row_id, _, card, ts, _ in txns:
        cands = [v for v in distinct if v[0] == card and ts is not None and v[1] <= ts]
        best = max((v[1] for v in cands), default=None)
        matches = [v for v in cands if v[1] == best]
        if not matches:
            expected.append((row_id, None, None))
        expected += [(row_id, v[1], v[2]) for v in matches]
    def key(r):
        return r[0], str(r[1]), str(r[2])

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_roc_auc_matches_pairwise_definition_with_ties(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0, 1, 1, 0, 0]), float(rnd.randint(0, 40))) for _ in range(300)]
    rows += [(None, 1.0), (1, None), (2, 5.0)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = metrics.roc_auc(df, "y", "s", blocks=8).first()
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert abs(got["auc"] - wins / (len(pos) * len(neg))) < 1e-12


def test_roc_auc_is_null_without_a_class(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] is None


def test_confusion_and_metrics_of_recorded_counts(spark):
    counts = spark.createDataFrame([(238, 27, 197, 1923)], "tp long, fp long, fn long, tn long")
    m = metrics.classification_metrics(counts).first()
    assert round(m["precision"], 4) == 0.8981
    assert round(m["recall"], 4) == 0.5471
    assert round(m["f1"], 4) == 0.68


def test_confusion_counts_add_up_and_skip_nulls(spark):
    rows = [(1, 1), (0, 1), (1, 0), (0, 0), (0, 0), (None, 1), (1, None), (2, 1)]
    df = spark.createDataFrame(rows, "y int, p int")
    c = metrics.confusion_matrix(df, "y", "p").first()
    assert (c.tp, c.fp, c.fn, c.tn) == (1, 1, 1, 2)
    agree = metrics.prediction_agreement(df, "y", "p").first()
    assert (agree.matching, agree.non_matching) == (3, 3)


def test_metrics_null_on_zero_denominator(spark):
    counts = spark.createDataFrame([(0, 0, 0, 5)], "tp long, fp long, fn long, tn long")
    m = metrics.classification_metrics(counts).first()
    assert m["precision"] is None and m["recall"] is None and m["f1"] is None


def test_top_k_distinct_counts_copies_once(spark):
    rows = [(i, float(i % 7)) for i in range(50)] + [(48, 6.0), (41, 6.0), (None, None)]
    df = spark.createDataFrame(rows, "row_id long, amt double").repartition(4)
    got = [(r["rank"], r["row_id"]) for r in
           rel.top_k_distinct(df, 5, [F.desc_nulls_last("amt"), F.asc("row_id")]).orderBy("rank").collect()]
    assert got == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]


def test_ordered_position_matches_sort(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1990, 1995, 2001, 2001, 2010])) for i in range(200)]
    rows += [(-2 ** 62, 2001), (2 ** 62, 2001), (2 ** 61, None)]  # ids far from all others
    df = spark.createDataFrame(rows, "row_index long, founded int").repartition(5)
    for descending, sign in ((True, -1), (False, 1)):
        placed = rel.ordered_position(df, "founded", "row_index", key_descending=descending)
        order = sorted(rows, key=lambda r: (r[1] is None, sign * (r[1] or 0), r[0]))
        assert {r["row_index"]: r["position"] for r in placed.collect()} == {r[0]: i + 1 for i, r in enumerate(order)}
    assert rel.ordered_position(df.limit(0), "founded", "row_index").count() == 0


def test_top_k_distinct_finds_what_copies_crowd_out(spark):
    rows = [(1, 9.0)] * 400 + [(i, float(i % 7)) for i in range(2, 60)]
    df = spark.createDataFrame(rows, "row_id long, amt double").repartition(4)
    top = rel.top_k_distinct(df, 4, [F.desc_nulls_last("amt"), F.asc("row_id")], value="amt", keys=["amt", "row_id"])
    assert sorted((r["rank"], r["row_id"]) for r in top.collect()) == [(1, 1), (2, 6), (3, 13), (4, 20)]


def test_duplicate_transactions_counts_copies_and_variants(spark):
    rows = [(1, "a", 5.0), (1, "a", 5.0), (2, "b", 1.0), (3, "b", 2.0), (4, "c", 1.0),
            (5, None, 1.0), (6, None, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, trans_num string, amt double")
    got = {r[0]: (r[1], r[2], r[3]) for r in tx.duplicate_transactions(df).collect()}
    assert got == {"a": (2, 1, 1), "b": (2, 2, 2), None: (2, 2, 5)}


def test_card_profile_is_exact_for_a_hot_card(spark):
    rows = [(f"t{i}", "hot" if i % 4 else "cold", f"m{i % 9}", 1.0, i % 10 == 0,
             BASE + dt.timedelta(hours=i)) for i in range(400)]
    rows += rows[:30]
    df = spark.createDataFrame(rows, f"trans_num string, cc_num string, merchant string, amt double, "
                                     f"f boolean, {TS} timestamp_ntz").withColumn(
        "is_fraud", F.col("f").cast("int"))
    got = {r["cc_num"]: (r["transactions"], r["spend"], r["frauds"], r["merchants"])
           for r in tx.card_spend_profile(df).collect()}
    assert got["hot"] == (300, 300.0, 20, 9)
    assert got["cold"] == (100, 100.0, 20, 9)


def test_trailing_totals_match_brute_force_across_buckets(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(300):
        key = "hot" if i % 5 else rnd.choice(["a", "b"])
        ts = None if i % 41 == 0 else BASE + dt.timedelta(seconds=rnd.randint(0, 5 * 3600))
        rows.append((i, key, ts, float(rnd.randint(1, 9))))
    df = spark.createDataFrame(rows, f"i long, k string, {TS} timestamp_ntz, v double")
    out = tx.trailing_totals(df, "k", TS, "v", [("short", 600), ("long", 1800)], bucket_seconds=1800)
    got = {r.i: (r.short_count, r.short_sum, r.long_count, r.long_sum) for r in out.collect()}
    assert len(got) == len(rows)
    for i, k, ts, _ in rows:
        if ts is None:
            assert got[i] == (None, None, None, None)
            continue
        expected = []
        for seconds in (600, 1800):
            vals = [v for _, k2, t2, v in rows
                    if k2 == k and t2 is not None and ts - dt.timedelta(seconds=seconds) <= t2 < ts]
            expected += [len(vals), sum(vals)]
        assert got[i] == tuple(expected), i


def test_roc_auc_of_empty_and_infinite_scores(spark):
    from cardwise.operators.metrics import roc_auc

    df = spark.createDataFrame([(1, float("inf")), (0, float("-inf")), (1, float("inf")), (0, float("inf"))],
                               "y int, s double")
    assert tuple(roc_auc(df, "y", "s").first()) == (0.75, 2, 2)
    assert tuple(roc_auc(df.limit(0), "y", "s").first()) == (None, 0, 0)


def _purchases(rnd, n):
    """Made-up purchases: card 'hot' makes most of them, some at one time, some without time or place."""
    t0 = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(n):
        ts = None if i % 97 == 5 else t0 + dt.timedelta(days=rnd.choice([0, 3, 200, 201, 500]), seconds=rnd.randint(0, 9000) / 2)
        place = (None, 1.0) if i % 11 == 3 else (rnd.uniform(-90, 90), rnd.uniform(-180, 180))
        rows.append((i, rnd.choice(["hot"] * 8 + ["b", "c"]), ts, *place))
    return rows


def _km(a, b, c, d):
    lat, lat_2 = math.radians(a), math.radians(c)
    cosine = math.sin(lat) * math.sin(lat_2) + math.cos(lat) * math.cos(lat_2) * math.cos(math.radians(d - b))
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_travel_speed_equals_brute_force_for_a_hot_card(spark):
    rows = _purchases(random.Random(8), 1200)
    df = spark.createDataFrame([*rows, rows[7], rows[9]],
                               "row_id long, cc_num string, trans_date_trans_time timestamp_ntz, merch_lat double, merch_long double")
    got = {r.row_id: r for r in tx.card_travel_speed(df.repartition(5)).collect()}
    last, want = {}, 0
    for row in sorted(rows, key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0])):
        before, last[row[1]] = last.get(row[1]), row
        if before is None:
            assert row[0] not in got
            continue
        want += 1
        found = got[row[0]]
        assert (found.cc_num, found.previous_row_id) == (row[1], before[0])
        seconds = (row[2] - before[2]).total_seconds() if row[2] and before[2] else None
        assert found.seconds == seconds
        if None in (row[3], before[3]):
            assert found.km is None and found.speed_kmh is None
            continue
        km = _km(before[3], before[4], row[3], row[4])
        assert abs(found.km - km) < 1e-3
        assert found.speed_kmh is None if not seconds else abs(found.speed_kmh - found.km / seconds * 3600) < 1e-6 * (1 + found.speed_kmh)
    assert len(got) == want


def test_very_near_places_are_not_at_one_place(spark):
    near = spark.range(1).select(tx.kilometres(*(F.lit(x) for x in (10.0, 20.0, 10.0000001, 20.0)))).first()[0]
    assert abs(near - 6371 * math.radians(1e-7)) < 1e-9


def test_greatest_before_with_an_extreme_order(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 300), rnd.randint(0, 99)) for _ in range(500)] + [(10**15, 5), (10**15, 200), (-10**15, 1)]
    df = spark.createDataFrame(rows, "i long, v int")
    for own in (False, True):
        got = sorted((r.i, r.v, r.m) for r in tx.greatest_before(df, "i", "v", "m", own, blocks=8).collect() if r.m is not None)
        want = [(i, v, max((w for j, w in rows if j < i or own and j == i), default=None)) for i, v in rows]
        assert got == sorted(w for w in want if w[2] is not None)
