"""Streaming loads: each landed file once, restarts add nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwise.streaming import (
    latest_totals,
    loads,
    stream_dedup,
    stream_hourly_totals,
    stream_incremental_load,
    stream_scores,
)

SCHEMA = ("row_id long, trans_date_trans_time timestamp_ntz, category string, amt double, "
          "trans_num string, is_fraud int")
T0 = dt.datetime(2023, 3, 1, 10, 0, 0)


_OWN = object()


def _row(i, minutes, num=_OWN, category="food", fraud=0):
    ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (i, ts, category, float(i), f"n{i}" if num is _OWN else num, fraud)


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_incremental_stream_loads_late_rows_once_across_restarts(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "f1", [_row(1, 0), _row(2, 30)])
    stream_incremental_load(spark, f"{landing}/f*", schema, sink, ckpt)
    # The second file holds a row 20 days older than everything loaded so far.
    _land(spark, landing, "f2", [_row(3, -20 * 24 * 60), _row(4, 60), _row(4, 60)])
    from cardwise.session import scratch_database

    table = f"{scratch_database(spark, 'test')}.loaded"
    stream_incremental_load(spark, f"{landing}/f*", schema, sink, ckpt, table=table)
    stream_incremental_load(spark, f"{landing}/f*", schema, sink, ckpt, table=table)
    assert sorted(r.row_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3, 4, 4]
    assert sorted(r.row_id for r in spark.table(table).collect()) == [1, 2, 3, 4, 4]


def test_dedup_stream_suppresses_copies_landing_later(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "f1", [_row(1, 0, "a"), _row(1, 0, "a"), _row(2, 5, None)])
    stream_dedup(spark, f"{landing}/f*", schema, sink, ckpt)
    _land(spark, landing, "f2", [_row(1, 0, "a"), _row(3, 10, "b"), _row(4, 11, None)])
    stream_dedup(spark, f"{landing}/f*", schema, sink, ckpt)
    got = sorted((r.row_id, r.trans_num) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "a"), (2, None), (3, "b"), (4, None)]


def test_hourly_totals_count_late_rows_and_copies_once(spark, scratch):
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "f1", [_row(1, 0), _row(2, 10, fraud=1), _row(3, 70, category=None)])
    stream_hourly_totals(spark, f"{landing}/f*", schema, log, ckpt)
    _land(spark, landing, "f2", [_row(4, 24 * 60), _row(5, 20), _row(2, 10, fraud=1), _row(6, None)])
    stream_hourly_totals(spark, f"{landing}/f*", schema, log, ckpt)
    stream_hourly_totals(spark, f"{landing}/f*", schema, log, ckpt)
    got = {(r.window_start, r.category): (r.transactions, r.frauds, r.amount)
           for r in latest_totals(spark, log).collect()}
    assert got == {
        (T0, "food"): (3, 1, 8.0),
        (T0 + dt.timedelta(hours=1), "travel"): (1, 0, 3.0),
        (T0 + dt.timedelta(days=1), "food"): (1, 0, 4.0),
    }


@pytest.fixture()
def lookups(monkeypatch):
    """A function that gives, per stateful operator, how often the streams run so far have looked up a key."""
    started, start = [], DataStreamWriter.start

    def kept(self, *args):
        started.append(start(self, *args))
        return started[-1]

    def found():
        counts = {}
        for state in (s for query in started for p in query.recentProgress for s in p["stateOperators"]):
            name = state["operatorName"]
            counts[name] = counts.get(name, 0) + state["customMetrics"]["rocksdbGetCount"]
        return counts

    monkeypatch.setattr(DataStreamWriter, "start", kept)
    return found


def test_streams_look_up_each_row_once(spark, scratch, lookups):
    landing = f"{scratch}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "f1", [_row(i, i) for i in range(50)] + [_row(3, 3), _row(60, 5, None)])
    stream_dedup(spark, f"{landing}/f*", schema, f"{scratch}/sink", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/sink").count() == 51
    assert lookups() == {"dedupe": 51}  # the row without a number needs none
    stream_hourly_totals(spark, f"{landing}/f*", schema, f"{scratch}/log", f"{scratch}/log-ckpt")
    assert [r.transactions for r in latest_totals(spark, f"{scratch}/log").collect()] == [51]
    assert lookups() == {"dedupe": 51, "dedupeWithinWatermark": 52, "stateStoreSave": 1}


def test_streams_resume_from_state_whose_rows_were_counted(spark, scratch, monkeypatch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "f1", [_row(1, 0), _row(2, 5)])
    with monkeypatch.context() as before:
        before.setattr(loads, "_use_rocksdb", lambda spark: spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass", loads.ROCKSDB))
        spark.conf.unset("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows")
        stream_dedup(spark, f"{landing}/f*", schema, sink, ckpt)
    _land(spark, landing, "f2", [_row(2, 5), _row(3, 9), _row(1, 0)])
    stream_dedup(spark, f"{landing}/f*", schema, sink, ckpt)
    assert sorted(r.row_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3]


def test_scores_and_alerts_across_restarts(spark, scratch):
    landing, scores, alerts, ckpt = (f"{scratch}/{name}" for name in ("landing", "scores", "alerts", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    score = lambda df: df.select("row_id", "amt", (F.col("amt") > 2).alias("alert"))
    run = lambda: stream_scores(spark, f"{landing}/f*", schema, score, scores, alerts, ckpt)
    no_amount = (6, T0, "food", None, "n6", 0)
    _land(spark, landing, "f1", [_row(1, 0), _row(3, 5), _row(3, 5), no_amount])
    run()
    assert [r.row_id for r in spark.read.parquet(alerts).collect()] == [3]
    # Copies of both earlier rows come after the restart, in files of their own.
    _land(spark, landing, "f2", [_row(3, 5), _row(4, -9000)])
    _land(spark, landing, "f3", [_row(1, 0), _row(2, 1)])
    run()
    run()
    assert sorted((r.row_id, r.alert) for r in spark.read.parquet(scores).collect()) == [
        (1, False), (2, False), (3, True), (4, True), (6, None)]
    assert sorted(r.row_id for r in spark.read.parquet(alerts).collect()) == [3, 4]


def test_alerts_lost_between_the_streams_come_with_the_next_run(spark, scratch):
    landing, scores, alerts, ckpt = (f"{scratch}/{name}" for name in ("landing", "scores", "alerts", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    score = lambda df: df.select("row_id", F.lit(True).alias("alert"))
    _land(spark, landing, "f1", [_row(1, 0)])
    # A run that stopped after its scores were written: the same first stream without the second.
    loads._use_rocksdb(spark)
    rows = loads._source(spark, f"{landing}/f*", schema, "parquet", 1000).dropDuplicates(["row_id"])
    loads._append(score(rows), scores, f"{ckpt}/scores")
    stream_scores(spark, f"{landing}/f*", schema, score, scores, alerts, ckpt)
    assert [r.row_id for r in spark.read.parquet(alerts).collect()] == [1]
