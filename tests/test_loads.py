"""Window loads, cursors, incremental loads and cleaning, on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardwise.operators import loads
from cardwise.session import materialize, scratch_database
from cardwise.sources.targets import CatalogTarget, PathTarget

TS = "trans_date_trans_time"


def _events(spark, stamps):
    rows = [(i, s, float(i)) for i, s in enumerate(stamps)]
    return spark.createDataFrame(rows, f"row_id long, {TS} timestamp_ntz, amount double")


def _target(spark):
    return CatalogTarget(spark, f"{scratch_database(spark, 'test')}.t")


def D(text):
    return dt.datetime.fromisoformat(text)


def test_first_100_days_exclude_day_100_and_null(spark):
    src = _events(spark, [D("2023-01-01"), D("2023-03-01"), D("2023-06-01"), D("2023-04-11"),
                          D("2023-04-10 23:59:59.999999"), None])
    target = _target(spark)
    result = loads.initial_window_load(src, target, TS, days=100)
    kept = sorted(r[TS] for r in target.read().collect())
    assert kept == [D("2023-01-01"), D("2023-03-01"), D("2023-04-10 23:59:59.999999")]
    assert result.written == 3


def test_next_window_is_exclusive_below_inclusive_above(spark):
    target = _target(spark)
    target.overwrite(_events(spark, [D("2023-01-01")]))
    src = _events(spark, [D("2023-01-01"), D("2023-01-15"), D("2023-03-01"), D("2023-03-02"),
                          D("2023-03-02 00:00:01"), None])
    result = loads.next_window_load(src, target, TS, days=60)
    got = sorted(r[TS] for r in result.rows.collect())
    assert got == [D("2023-01-15"), D("2023-03-01"), D("2023-03-02")]


def test_next_window_on_missing_target_is_initial_load(spark):
    target = _target(spark)
    src = _events(spark, [D("2023-01-01"), D("2023-05-01")])
    loads.next_window_load(src, target, TS, days=60, initial_days=100)
    assert [r[TS] for r in target.read().collect()] == [D("2023-01-01")]


def test_gap_stalls_without_skip_and_moves_with_it(spark):
    target = _target(spark)
    target.overwrite(_events(spark, [D("2023-01-01")]))
    src = _events(spark, [D("2023-01-01"), D("2023-06-01"), D("2023-07-31"), D("2023-08-01")])
    assert loads.next_window_load(src, target, TS, days=60).rows.count() == 0
    moved = loads.next_window_load(src, target, TS, days=60, skip_gaps=True)
    assert sorted(r[TS] for r in moved.rows.collect()) == [D("2023-06-01"), D("2023-07-31")]


def test_backfill_loads_every_row_once_in_consecutive_batches(spark):
    stamps = [D("2023-01-01"), D("2023-02-01"), D("2023-04-11"), D("2023-04-12"),
              D("2023-04-12"), D("2023-06-10"), D("2024-03-01"), D("2024-03-01 00:00:00.5"),
              None]
    src = _events(spark, stamps)
    result = loads.windowed_backfill(src, _target(spark), TS, first_days=100, days=60)
    rows = result.rows.collect()
    assert sorted(r["row_id"] for r in rows) == [i for i, s in enumerate(stamps) if s]
    spans = {}
    for r in rows:
        lo, hi = spans.get(r["batch"], (r[TS], r[TS]))
        spans[r["batch"]] = (min(lo, r[TS]), max(hi, r[TS]))
    assert sorted(spans) == list(range(1, len(spans) + 1))
    ordered = [spans[b] for b in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    # [01-01, 04-11); the next 60 days after 02-01 are empty, so [04-11, 06-10]
    # (06-10 is exactly 60 days later and included); then [2024-03-01, ...].
    assert ordered == [(D("2023-01-01"), D("2023-02-01")), (D("2023-04-11"), D("2023-06-10")),
                       (D("2024-03-01"), D("2024-03-01 00:00:00.5"))]


def test_high_water_mark_of_missing_and_loaded_targets(spark, scratch):
    missing = loads.high_water_mark(PathTarget(spark, f"{scratch}/absent"), TS).first()
    assert missing["hwm"] is None and missing["rows"] == 0
    target = _target(spark)
    target.overwrite(_events(spark, [D("2023-01-01 10:00:00.123456"), None]))
    row = loads.high_water_mark(target, TS).first()
    assert row["hwm"] == D("2023-01-01 10:00:00.123456") and row["rows"] == 2


def test_incremental_load_twice_appends_nothing_the_second_time(spark):
    target = _target(spark)
    target.overwrite(_events(spark, [D("2023-01-01")]))
    src = _events(spark, [D("2022-12-31"), D("2023-01-01"), D("2023-01-02"), D("2023-01-02")])
    first = loads.incremental_load(src, target, TS)
    second = loads.incremental_load(src, target, TS)
    assert first.written == 2 and second.written == 0
    assert target.read().count() == 3


def test_incremental_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/source"
    _events(spark, [D("2023-01-01"), D("2023-02-01")]).write.parquet(path)
    target = _target(spark)
    target.overwrite(_events(spark, [D("2023-01-01")]))
    result = loads.incremental_load(spark.read.parquet(path), target, TS)
    plan = result.rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trans_date_trans_time), GreaterThan(trans_date_trans_time" in plan


def test_clean_transactions_fixture(spark):
    # Made up: a leap-day birth, a date in another format, missing and empty categories.
    rows = [("r9", "grocery_pos", "5500", "Ida", "Noor", 12, "1963-11-02", D("2024-02-29 23:59:59")),
            ("r7", None, "5501", "Odo", "Pell", None, "2000-02-29", D("2023-06-30 00:00:00")),
            ("r8", "", "5502", None, "Quist", 70, "31/12/1999", None)]
    df = spark.createDataFrame(rows, "id string, category string, cc_num string, first string, "
                                     "last string, city_pop int, dob string, "
                                     f"{TS} timestamp")
    out = loads.clean_transactions(df, as_of="2025-01-01")
    assert out.columns == ["id", "category", "first_name", "last_name", "population", "dob",
                           TS, "Age", "Date"]
    got = [(r["category"], r["Age"], r["Date"]) for r in out.orderBy("id").collect()]
    assert got == [("travel", 24, dt.date(2023, 6, 30)), ("", None, None),
                   ("grocery_pos", 61, dt.date(2024, 2, 29))]


def test_latest_version_keeps_tied_distinct_versions(spark):
    rows = [("a", "x", D("2023-01-01")), ("a", "y", D("2023-02-01")), ("a", "z", D("2023-02-01")),
            ("a", "z", D("2023-02-01")), ("b", "p", None), ("b", "q", None), ("c", "r", None),
            ("c", "s", D("2022-01-01"))]
    df = spark.createDataFrame(rows, "cc_num string, city string, last_updated timestamp_ntz")
    got = sorted((r[0], r[1]) for r in loads.latest_version(df, "cc_num", "last_updated").collect())
    assert got == [("a", "y"), ("a", "z"), ("b", "p"), ("b", "q"), ("c", "s")]


def test_stamp_changes(spark):
    schema = "cc_num string, city string, zip int, last_updated timestamp_ntz"
    prev = spark.createDataFrame([("a", "x", 1, D("2023-01-01")), ("b", "y", None, D("2023-01-01")),
                                  ("d", "w", 4, D("2023-01-01"))], schema)
    cur = spark.createDataFrame([("a", "x", 1, D("2023-01-01")), ("b", "y", 2, D("2024-01-01")),
                                 ("c", "z", 3, D("2024-01-01"))], schema)
    got = {r[0]: (r[1], r[2]) for r in
           loads.stamp_changes(prev, cur, "cc_num", D("2025-01-01")).collect()}
    assert got == {"a": ("unchanged", D("2023-01-01")), "b": ("changed", D("2025-01-01")),
                   "c": ("inserted", D("2025-01-01"))}


def test_clean_customers_mode_taken_before_filter(spark):
    # Made-up customer rows for the test.
    rows = [(1, "Ann", "Lee", None), (2, "Bo", None, "China"), (3, "Cy", "Do", "China"),
            (4, "Di", "Em", "Peru"), (5, "Ed", "Fu", " China"), (6, "Fa", "Go", "china")]
    df = spark.createDataFrame(rows, "row_index long, first_name string, last_name string, "
                                     "country string")
    out = loads.clean_customers(df, "China", key="ROW_INDEX").orderBy("ROW_INDEX").collect()
    assert [r["ROW_INDEX"] for r in out] == [1, 2, 3]
    assert [r["FULLNAME"] for r in out] == ["Ann Lee", None, "Cy Do"]
    assert all(30000 <= r["SALARY"] < 100000 for r in out)


def test_clean_customers_requires_columns(spark):
    from cardwise.operators.cleaning import MissingColumnsError

    df = spark.createDataFrame([(1, "A")], "row_index long, first_name string")
    with pytest.raises(MissingColumnsError):
        loads.clean_customers(df, "China")


def test_source_filter_uses_literal_in_column_type(spark):
    lit = loads.typed_literal(D("2023-01-01 00:00:00.000001"), spark.range(1).select(
        F.lit("2023-01-01").cast("timestamp_ntz").alias("t")).schema["t"].dataType)
    assert spark.range(1).select(lit.alias("v")).first()["v"] == D("2023-01-01 00:00:00.000001")


def test_high_water_mark_query_of_missing_folder(spark, scratch):
    from cardwise.plans import warehouse

    row = warehouse.high_water_mark(spark, f"{scratch}/no-such-folder").first()
    assert row["hwm"] is None and row["rows"] == 0


def test_other_read_failures_are_not_an_empty_cursor(spark, scratch):
    import os

    os.makedirs(f"{scratch}/bad", exist_ok=True)
    with open(f"{scratch}/bad/part-0.parquet", "w") as handle:
        handle.write("not parquet")
    with pytest.raises(Exception) as info:
        loads.high_water_mark(PathTarget(spark, f"{scratch}/bad"), TS).collect()
    assert "TABLE_OR_VIEW_NOT_FOUND" not in str(info.value)


def test_version_history_joins_unchanged_versions(spark):
    # Made-up log: a copy, two versions with one stamp, an unchanged version, NULLs and a return to old values.
    rows = [("k", 1, "x", None), ("k", 1, "x", None), ("k", 2, "x", None), ("k", 3, "y", 5), ("k", 3, "y", None),
            ("k", 4, "x", None), ("m", 9, None, None)]
    log = spark.createDataFrame(rows, "id string, at int, name string, size int")
    got = sorted((tuple(r) for r in loads.version_history(log, "id", "at").collect()), key=lambda r: (r[0], r[3]))
    assert got == [("k", "x", None, 1, 3, False), ("k", "y", None, 3, 4, False), ("k", "x", None, 4, None, True),
                   ("m", None, None, 9, None, True)]


def test_version_history_of_a_hot_key_equals_brute_force(spark):
    rnd = random.Random(6)
    t0 = dt.datetime(2020, 1, 1)
    log = [(rnd.choice(["hot"] * 9 + ["x"]), rnd.choice("ab"), t0 + dt.timedelta(days=rnd.randint(0, 900))) for _ in range(800)]
    df = spark.createDataFrame(log, "id string, name string, at timestamp_ntz")
    got = sorted(tuple(r) for r in loads.version_history(df, "id", "at").select("id", "name", "valid_from", "valid_to").collect())
    want = []
    for key in ("hot", "x"):
        at = {}
        for k, name, stamp in log:
            if k == key:
                at[stamp] = min(name, at.get(stamp, name))
        periods = []
        for stamp in sorted(at):
            if not periods or periods[-1][0] != at[stamp]:
                periods.append((at[stamp], stamp))
        want += [(key, name, start, following[1] if following else None)
                 for (name, start), following in zip(periods, [*periods[1:], None])]
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want, key=lambda r: r[:3])]
    assert {r[:3]: r[3] for r in got} == {r[:3]: r[3] for r in want}


def test_gap_repair_appends_what_the_table_lacks(spark):
    schema = "row_id long, v string"
    target = CatalogTarget(spark, f"{scratch_database(spark, 'gaps')}.t")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n"), (4, "d")], schema)
    rename = lambda df: df.withColumnRenamed("row_id", "id")
    target.overwrite(rename(source.filter("row_id IN (1, 4)")))
    before = set(target.read().inputFiles())
    found = loads.repair_gaps(source, target, "row_id", "id", rename)
    assert found.written == 4
    assert sorted(map(tuple, found.rows.collect()), key=repr) == sorted([(2, "b"), (2, "b"), (3, "c"), (None, "n")], key=repr)
    assert before < set(target.read().inputFiles())  # what was there stays untouched
    after = set(target.read().inputFiles())
    again = loads.repair_gaps(source, target, "row_id", "id", rename)
    assert again.written == 0 and again.rows.count() == 0 and set(target.read().inputFiles()) == after
    assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)


def test_gap_repair_of_a_missing_table_loads_all(spark):
    target = CatalogTarget(spark, f"{scratch_database(spark, 'gaps')}.t")
    source = spark.createDataFrame([(1,), (1,)], "row_id long")
    assert loads.repair_gaps(source.limit(0), target, "row_id").written == 0 and not target.exists()
    assert loads.repair_gaps(source, target, "row_id").written == 2


@pytest.mark.parametrize("at_most", [10, 1])
def test_gap_repair_sends_few_missing_keys_to_the_rows(spark, monkeypatch, at_most):
    """Whole rows are shuffled only when very many keys are missing, whatever Spark would broadcast."""
    plans = {}

    def stored(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, purpose)

    monkeypatch.setattr(loads, "materialize", stored)
    monkeypatch.setattr(loads, "BROADCAST_KEYS", at_most)
    target = CatalogTarget(spark, f"{scratch_database(spark, 'gaps')}.t")
    source = spark.createDataFrame([(n // 2, str(n)) for n in range(20)] + [(None, "n")], "row_id long, v string")
    target.overwrite(source.filter("row_id > 1"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert loads.repair_gaps(source, target, "row_id").written == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("BroadcastHashJoin" in plans["missing-rows"]) == (at_most == 10)
    assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
