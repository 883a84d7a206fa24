"""Queries without reference SQL, checked against exact values or their laws."""

from __future__ import annotations

import json
import math

import pytest

from cardwise.plans import fraud, transactions, warehouse
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_distinct_cards_within_bounds(spark, data_dir):
    exact = dict(duck(data_dir).execute(
        "SELECT merchant, count(DISTINCT cc_num) FROM card_txns WHERE merchant IS NOT NULL "
        "GROUP BY merchant").fetchall())
    rows = dict(duck(data_dir).execute(
        "SELECT merchant, count(*) FROM card_txns WHERE merchant IS NOT NULL GROUP BY merchant").fetchall())
    got = transactions.approx_distinct_cards_per_merchant(spark, data_dir).collect()
    assert {r.merchant for r in got} == set(exact)
    for r in got:
        assert r.transactions == rows[r.merchant]
        assert abs(r.approx_cards - exact[r.merchant]) <= max(1, 0.06 * exact[r.merchant])


def test_approx_quantiles_are_group_values_near_the_exact_rank(spark, data_dir):
    values = {}
    for cat, amt in duck(data_dir).execute(
            "SELECT coalesce(category, 'travel'), amt FROM card_txns WHERE amt IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(amt)
    got = transactions.approx_amount_quantiles(spark, data_dir).collect()
    assert {r.category for r in got} == set(values)
    for r in got:
        amounts = sorted(values[r.category])
        assert r.rows == len(amounts)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in amounts
            target = math.ceil(p * len(amounts))
            lo = amounts.index(v) + 1
            hi = len(amounts) - amounts[::-1].index(v)
            slack = 0.01 * len(amounts)
            assert lo - slack <= target <= hi + slack


def test_split_share(spark, data_dir):
    rows = fraud.train_test_split(spark, data_dir).collect()
    share = sum(r.split == "test" for r in rows) / len(rows)
    assert abs(share - 0.2) <= 0.01 + 3 * math.sqrt(0.16 / len(rows))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.row_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_id.values())


def test_backfill_loads_every_timed_row_once(spark, data_dir):
    rows = warehouse.windowed_backfill(spark, data_dir).collect()
    expected = duck(data_dir).execute(
        "SELECT count(*) FROM card_txns WHERE trans_date_trans_time IS NOT NULL").fetchall()[0][0]
    assert len(rows) == expected
    spans = {}
    for r in rows:
        lo, hi = spans.get(r.batch, (r.trans_date_trans_time, r.trans_date_trans_time))
        spans[r.batch] = (min(lo, r.trans_date_trans_time), max(hi, r.trans_date_trans_time))
    assert sorted(spans) == list(range(1, len(spans) + 1))
    ordered = [spans[b] for b in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
