"""Projection, filter and cleaning operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwise.operators import cleaning as clean
from cardwise.operators import relational as rel
from cardwise.operators.model import index_label
from cardwise.sources import from_rows, write_table_append, write_table_overwrite
from cardwise.session import scratch_database

# Made-up organization rows for the test.
ORGS = [(1, "Acme, Inc.", "China", 1990, None, 10), (2, "Beta", "Peru", 2005, "Tech", 0),
        (3, "Gamma", None, None, "", None), (4, "Delta", "China", 1999, "Retail", 9995)]
SCHEMA = "row_index long, name string, country string, founded int, industry string, employees int"


@pytest.fixture()
def orgs(spark):
    return spark.createDataFrame(ORGS, SCHEMA)


def test_project_filter_and_derive(orgs):
    out = clean.project(orgs, "row_index", later=F.col("founded") + 10)
    assert out.columns == ["row_index", "later"]
    assert [r.row_index for r in clean.filter_rows(orgs, F.col("country") == "China").collect()] == [1, 4]
    derived = clean.derive_column(orgs, "f10", "founded + 10")
    assert [r.f10 for r in derived.orderBy("row_index").collect()] == [2000, 2015, None, 2009]


def test_drop_and_rename(orgs):
    assert clean.drop_columns(orgs, "industry", "absent").columns == [
        "row_index", "name", "country", "founded", "employees"]
    renamed = clean.rename_columns(orgs, {"country": "nation", "absent": "x"})
    assert renamed.columns[2] == "nation"
    assert clean.rename_by_position(orgs, 0, "id").columns[0] == "id"
    assert clean.uppercase_columns(orgs).columns[:2] == ["ROW_INDEX", "NAME"]


def test_fill_constant_only_fills_null(orgs):
    got = [r.industry for r in clean.fill_constant(orgs, {"industry": "Unknown"}).orderBy("row_index").collect()]
    assert got == ["Unknown", "Tech", "", "Retail"]


def test_fill_mode_ties_go_to_the_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "c string")
    assert sorted(r.c for r in clean.fill_mode(df, "c").collect()) == ["a", "a", "a", "b", "b", "c"]


def test_cast_column_strict_and_lenient(spark):
    df = spark.createDataFrame([("2020-01-02",), ("bad",)], "d string")
    assert [r.d for r in clean.cast_column(df, "d", "date").collect()][1] is None
    with pytest.raises(Exception):
        clean.cast_column(df, "d", "date", strict=True).collect()


def test_scale_by_max_and_zero_max(spark, orgs):
    got = [r.s for r in clean.scale_by_max(orgs, "employees", "s").orderBy("row_index").collect()]
    assert got == [10 / 9995, 0.0, None, 1.0]
    zeros = spark.createDataFrame([(0,), (None,)], "e int")
    assert [r.e for r in clean.scale_by_max(zeros, "e").collect()] == [None, None]


def test_categorize_null_takes_default(orgs):
    out = clean.categorize(orgs, "age", [(F.col("founded") < 2000, "old")], "new")
    assert [r.age for r in out.orderBy("row_index").collect()] == ["old", "new", "new", "old"]


def test_require(orgs):
    assert clean.require(orgs, ["name"], non_empty=True) is orgs
    with pytest.raises(clean.MissingColumnsError):
        clean.require(orgs, ["nope"])
    with pytest.raises(clean.EmptyResultError):
        clean.require(orgs.filter("false"), non_empty=True)


def test_time_range_bounds(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2023, 1, d),) for d in (1, 2, 3)], "t timestamp_ntz")
    lo, hi = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 3)
    assert clean.filter_time_range(df, "t", lo, hi, "left").count() == 2
    assert [r.t.day for r in clean.filter_time_range(df, "t", lo, hi, "right").collect()] == [2, 3]


def test_sort_nulls_first_ascending_last_descending(orgs):
    asc = [r.founded for r in rel.sort_rows(orgs, F.asc("founded")).collect()]
    desc = [r.founded for r in rel.sort_rows(orgs, F.desc("founded")).collect()]
    assert asc == [None, 1990, 1999, 2005] and desc == [2005, 1999, 1990, None]


def test_group_average_and_count(orgs):
    avg = {r.country: (r.avg, r.rows) for r in rel.group_average(orgs, "country", "employees").collect()}
    assert avg == {"China": (5002.5, 2), "Peru": (0.0, 1), None: (None, 1)}
    assert {r.country: r["count"] for r in rel.group_count(orgs, "country").collect()}[None] == 1


def test_index_label_orders(spark):
    df = spark.createDataFrame([("view",), ("click",), ("view",)], "event_type string")
    alpha = {r.event_type: r.label for r in index_label(df, "event_type").collect()}
    freq = {r.event_type: r.label for r in index_label(df, "event_type", order="frequencyDesc").collect()}
    assert alpha == {"click": 0.0, "view": 1.0} and freq == {"view": 0.0, "click": 1.0}


def test_table_writes(spark):
    name = f"{scratch_database(spark, 'test')}.t"
    rows = from_rows(spark, [(1, "a")], "id int, v string")
    assert write_table_append(rows.filter("false"), name) is False
    assert write_table_append(rows, name) is True
    write_table_append(from_rows(spark, [("b", 2)], "v string, id int"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b")]
    write_table_overwrite(rows, name)
    write_table_overwrite(rows, name)
    assert spark.table(name).count() == 1


def test_limit_rows_plain_and_ordered(orgs):
    assert rel.limit_rows(orgs, 2).count() == 2
    top = rel.limit_rows(orgs, 2, [F.desc_nulls_last("employees")]).collect()
    assert [r.row_index for r in top] == [4, 1]


def test_assemble_features_rejects_null(spark):
    from cardwise.operators.model import assemble_features

    df = spark.createDataFrame([(1.0, 2)], "amt double, zip int")
    assert list(assemble_features(df, ["amt", "zip"]).first().features) == [1.0, 2.0]
    with pytest.raises(Exception):
        assemble_features(spark.createDataFrame([(None, 2)], "amt double, zip int"),
                          ["amt", "zip"]).collect()
