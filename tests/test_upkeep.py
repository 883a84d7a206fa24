"""Tables kept up to date by batches, and comparison of large tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cardwise.operators import audit
from cardwise.operators import transactions as tx

SCHEMA = "id string, a string, b int, at int"


def _files(spark, name):
    return set(spark.table(name).inputFiles())


def _choose(rows):
    """The latest row; of several, the smallest with NULL first."""
    latest = max(r[3] for r in rows)
    return min((r for r in rows if r[3] == latest), key=lambda r: [(x is not None, x) for x in r])


def _compared(a, b, **more):
    return sorted(tuple(r) for r in audit.compare_tables(a, b, "k", **more).collect())


def test_differences_of_two_tables(spark):
    rows = [(i, None if i % 5 == 0 else "x", "y" if i % 7 else None) for i in range(1000)]
    source = spark.createDataFrame(rows, "k long, a string, b string")
    copy = spark.createDataFrame([
        (k, *{10: ("y", None), 500: (None, "z"), 999: ("", "y")}.get(k, (a, b))) for k, a, b in rows if k not in (3, 600)] + [(5000, "x", "x")],
        source.schema)
    # A NULL that changes places (row 10 had NULL, 'y') is seen, and so is empty text.
    want = [(3, "missing", None), (10, "changed", "a,b"), (500, "changed", "b"), (600, "missing", None), (999, "changed", "a"), (5000, "extra", None)]
    for ranges in (1, 50):
        assert _compared(source, copy, ranges=ranges) == want
    other = {"missing": "extra", "extra": "missing", "changed": "changed"}
    assert _compared(copy, source) == [(k, other[d], c) for k, d, c in want]
    assert _compared(source, source) == [] == _compared(source.limit(0), source.limit(0))
    assert len(_compared(source, source.limit(0))) == 1000


def test_equal_ranges_are_not_compared_row_by_row(spark):
    source = spark.range(10_000).select(F.col("id").alias("k"), F.lit("x").alias("a"))
    copy = source.withColumn("a", F.when(F.col("k").isin(4200, 4201), "y").otherwise(F.col("a")))
    [(low, high)] = audit.differing_ranges(source, copy, "k", ranges=100)
    assert low <= 4200 < 4201 < high and high - low < 400


def test_active_cards_are_near_the_exact_numbers(spark):
    rnd = random.Random(3)
    start = dt.datetime(2023, 1, 1)
    rows = [(i, f"c{int(rnd.paretovariate(0.3)) % 3000}", start + dt.timedelta(days=rnd.choice([*range(12), 40, 41]), hours=rnd.randint(0, 23)))
            for i in range(20_000)]
    df = spark.createDataFrame([*rows, *rows[:500], (99_999, "c1", None)], "row_id long, cc_num string, trans_date_trans_time timestamp_ntz")
    got = tx.active_cards(tx.daily_card_summaries(df), [("week", 7), ("ever", None)]).collect()
    assert sorted({r[2].date() for r in rows}) == sorted(r.date for r in got)
    for r in got:
        assert r.transactions == sum(t.date() == r.date for _, _, t in rows)
        for name, days in (("week", 7), ("ever", 10_000)):
            exact = len({c for _, c, t in rows if 0 <= (r.date - t.date()).days < days})
            assert abs(r[name] - exact) <= max(1, 0.05 * exact)
