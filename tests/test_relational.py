"""Joins on the staff tables before and after a delete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwise.operators import relational as rel

# Staff made up for the test: one person manages two departments, one
# department's manager has left, and one person has no department.
EMPLOYEES = [(10, "Ada", "Quill", "Lab", 41000.0), (11, "Bela", "Ito", "Lab", None),
             (12, "Cato", "Ruiz", "Lab", 39500.0), (13, "Dina", "Voss", None, 62000.0)]
DEPARTMENTS = [(7, "Lab", 12), (8, "Archive", 12), (9, "Field", 99)]


@pytest.fixture()
def staff(spark):
    e = spark.createDataFrame(EMPLOYEES, "employee_id int, first_name string, last_name string, "
                                         "department string, salary double")
    d = spark.createDataFrame(DEPARTMENTS, "department_id int, department_name string, manager_id int")
    return e, d


def _counts(e, d):
    cols = [e["employee_id"], e["first_name"], e["last_name"], d["department_name"]]
    m = e.select(F.col("employee_id").alias("mid"), F.col("first_name").alias("mf"))
    return (rel.join_inner(e, d, "employee_id", "manager_id").count(),
            rel.join_left(e, d, "employee_id", "manager_id").count(),
            rel.join_right(e, d, "employee_id", "manager_id").count(),
            rel.join_full(e, d, "employee_id", "manager_id", cols).count(),
            rel.join_cross(e, d).count(),
            rel.peer_pairs(e, "department", "employee_id").count(),
            rel.join_chain(e, (d, e["employee_id"] == d["manager_id"], "inner"),
                           (m, d["manager_id"] == m["mid"], "inner")).count())


def test_joins_before_the_delete(staff):
    assert _counts(*staff) == (2, 5, 3, 6, 12, 6, 2)


def test_joins_after_the_delete(staff):
    e, d = staff
    assert _counts(e.filter("employee_id <> 12"), d) == (0, 3, 3, 6, 9, 2, 0)


def test_salted_peer_pairs_equal_plain_ones(spark):
    rows = [(i, "big" if i % 3 else "small", f"n{i}") for i in range(60)] + [(99, None, "x")]
    df = spark.createDataFrame(rows, "id long, dept string, name string")
    plain = sorted(rel.peer_pairs(df, "dept", "id", ["name"]).collect())
    salted = sorted(rel.peer_pairs(df, "dept", "id", ["name"], salt=5).collect())
    assert plain == salted and len(plain) == 40 * 39 + 20 * 19


def test_full_join_distinct_collapses_identical_rows(spark):
    e = spark.createDataFrame([(1, "a")], "id int, n string")
    d = spark.createDataFrame([("x", 7), ("x", 8)], "dn string, mid int")
    out = rel.join_full(e, d, "id", "mid", [e["id"], d["dn"]])
    assert sorted(out.collect(), key=str) == sorted([(1, None), (None, "x")], key=str)


def test_union_all_and_distinct(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert rel.union_all(a, b).count() == 5
    assert rel.union_distinct(a, b).count() == 3


def test_count_rows_in_one_pass(spark):
    df = spark.createDataFrame([(1, "a"), (0, None), (None, "a")], "f int, c string")
    row = rel.count_rows(df, {"frauds": F.col("f") == 1, "no_c": F.col("c").isNull()},
                         {"distinct_c": F.count_distinct("c")}).first()
    assert (row.rows, row.frauds, row.no_c, row.distinct_c) == (3, 1, 1, 1)


def test_smallest_rows_equals_ordered_limit(spark):
    import random

    rnd = random.Random(4)
    keys = [rnd.randint(0, 10_000) for _ in range(3000)] + [5, 5, 5] + [None] * 4
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(5)
    ordered = sorted(k for k in keys if k is not None) + [None] * 4
    for n in (1, 7, 100, 2999, 3005):
        got = [r.k for r in rel.smallest_rows(df, "k", n).collect()]
        assert sorted(got, key=lambda k: (k is None, k or 0)) == ordered[:n]
    skewed = spark.createDataFrame([(float(x),) for x in [0.0] * 50 + [1e9, -3.5, -1e12, float("nan")]],
                                   "k double")
    got = sorted(r.k for r in rel.smallest_rows(skewed, "k", 10).collect())
    assert got == [-1e12, -3.5] + [0.0] * 8


def test_rank_by_matches_sql_rank(spark):
    import random

    rnd = random.Random(8)
    values = [rnd.choice([None, 10.0, 20.5, 20.5, 30.0]) if i % 3 else float(rnd.randint(0, 50))
              for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v double")
    for descending in (True, False):
        got = {r.i: r["rank"] for r in rel.rank_by(df, "v", descending, max_blocks=7).collect()}
        for i, v in enumerate(values):
            ahead = sum(1 for w in values if w is not None and (
                v is None or (w > v if descending else w < v)))
            assert got[i] == 1 + ahead


def test_top_k_distinct_cut_equals_plain(spark):
    import random

    rnd = random.Random(12)
    rows = [(i, rnd.choice([None, -5.0, 0.0, float("nan"), round(rnd.lognormvariate(3, 2), 2)]))
            for i in range(2000)]
    rows += rows[:300]
    df = spark.createDataFrame(rows, "row_id long, amt double").repartition(6)
    order = [F.desc_nulls_last("amt"), F.asc("row_id")]
    for k in (1, 10, 150, 1990, 2500):
        plain = rel.top_k_distinct(df, k, order).orderBy("rank").collect()
        cut = rel.top_k_distinct(df, k, order, value="amt", keys=["amt", "row_id"]).orderBy("rank").collect()
        def norm(rows):
            return [tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rows]

        assert norm(cut) == norm(plain)


def test_order_cut_keeps_few_rows_beyond_the_wanted_ones(spark):
    from decimal import Decimal

    large = spark.range(10**12, 10**12 + 200_000).withColumnRenamed("id", "k")
    assert 500 <= large.filter(rel.order_cut(large, "k", 500)).count() <= 1000
    assert 500 <= large.filter(rel.order_cut(large, "k", 500, descending=True)).count() <= 1000
    assert rel.order_cut(large, "k", 200_001) is None
    spread = spark.createDataFrame([(x,) for x in (-2**63, 2**63 - 1, 5, 5, 5, 6, None)], "k long")
    assert sorted(r.k for r in rel.smallest_rows(spread, "k", 3).collect()) == [-2**63, 5, 5]
    odd = spark.createDataFrame([(float(x),) for x in ("nan", "inf", "-inf", "1", "nan")], "k double")
    assert [r.k for r in rel.smallest_rows(odd, "k", 2).collect()] == [float("-inf"), 1.0]
    exact = spark.createDataFrame([(Decimal(x),) for x in ("1.10", "1.11", "9.00")], "k decimal(10,2)")
    assert [r.k for r in rel.smallest_rows(exact, "k", 2).collect()] == [Decimal("1.10"), Decimal("1.11")]
    assert rel.smallest_rows(exact.limit(0), "k", 2).count() == 0
