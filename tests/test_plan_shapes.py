"""Physical plans have the shape that scales: pruned scans, pushed filters,
bounded merges, partial aggregation and no Python evaluation."""

from __future__ import annotations

import re

import pytest

from cardwise.operators import loads, model
from cardwise.plans import fraud, organizations, staff, transactions


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters) without truncation."""
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, previous)


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(transactions.first_100_days_category_summary(spark, data_dir))
    assert "GreaterThanOrEqual(trans_date_trans_time" in plan
    assert "LessThan(trans_date_trans_time" in plan
    assert "ReadSchema: struct<trans_date_trans_time:timestamp_ntz,category:string,amt:double,is_fraud:int>" in plan


def test_counts_read_only_their_columns(spark, data_dir):
    plan = _plan(transactions.count_rows(spark, data_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") == 3 for s in schemas)


def test_top_transactions_cut_each_partition_first(spark, data_dir):
    plan = _plan(transactions.top_transactions(spark, data_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_duplicates_leave_whole_rows_where_they_are(spark, data_dir):
    """Only rows of repeated numbers, which the first join picks out, are shuffled whole."""
    plan = _plan(transactions.duplicate_transactions(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "SortMergeJoin" not in plan


def test_hot_card_totals_are_partial_aggregates(spark, data_dir):
    plan = _plan(transactions.card_spend_profile(spark, data_dir))
    assert "SinglePartition" not in plan
    assert "partial_sum" in plan or "partial_count" in plan


def test_as_of_join_is_an_equi_join_on_card_and_bucket(spark, data_dir):
    plan = _plan(transactions.txn_cardholder_asof(spark, data_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_copies_for_the_backtest_are_removed_without_sorting(spark, data_dir):
    rows = fraud._clean_once(spark, data_dir).select(loads.EVENT_TIME, model.LABEL, *model.FEATURES)
    plan = _plan(rows)
    assert "HashAggregate" in plan and "Sort" not in plan


def test_as_of_join_sends_no_versions_to_every_task(spark, data_dir):
    """However small the version table is, its copies per bucket may not be."""
    plan = _plan(transactions.txn_cardholder_asof(spark, data_dir))
    assert not re.search(r"BroadcastHashJoin .*LeftOuter", plan) and re.search(r"SortMergeJoin .*LeftOuter", plan)


def test_as_of_join_finds_next_versions_without_sending_them_to_every_task(spark, data_dir):
    """The times at which versions end are as many as the versions."""
    plan = _plan(transactions.txn_cardholder_asof(spark, data_dir))
    assert "Broadcast" not in plan and re.search(r"SortMergeJoin .*Inner", plan)


@pytest.mark.parametrize("query", [
    transactions.daily_category_fraud_rate, transactions.late_arrivals, transactions.card_velocity,
    
    organizations.organizations_by_founded, staff.department_peer_pairs,
    
])
def test_no_python_evaluation(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
