"""File sources and sinks: CSV and JSON round trips, key/value output, inventories."""

from __future__ import annotations

import json
import os

import pytest

SCHEMA = "id long, name string, note string, amount double"
ROWS = [(1, "Ann", "a, quoted \"word\"", 1.5), (2, "  padded  ", "", None), (3, None, "x", 2.0)]


def test_jdbc_connection_hides_its_password():
    from cardwise.sources import JdbcConnection

    # A made-up connection for the test; no database is contacted.
    conn = JdbcConnection(url="jdbc:postgresql://db.example/warehouse", user="loader",
                          password="not-a-real-secret", properties={"sslmode": "require"})
    assert "not-a-real-secret" not in repr(conn)
    assert conn.options() == {"url": "jdbc:postgresql://db.example/warehouse", "sslmode": "require",
                              "user": "loader", "password": "not-a-real-secret"}


def test_csv_to_database_keeps_line_breaks_in_fields(spark, scratch):
    from cardwise.operators.loads import csv_to_database
    from cardwise.sources.targets import PathTarget

    spark.createDataFrame([(1, "two\nlines"), (2, "one")], "id int, note string").write.csv(f"{scratch}/m", header=True)
    target = PathTarget(spark, f"{scratch}/loaded")
    csv_to_database(spark, f"{scratch}/m", target, "id int, note string", multiline=True)
    assert sorted(map(tuple, target.read().collect())) == [(1, "two\nlines"), (2, "one")]


def test_only_a_missing_table_counts_as_missing():
    from cardwise.sources.targets import reports_missing_table

    class SqlError:  # stands in for a Java exception
        def __init__(self, state, code=0):
            self.getSQLState, self.getErrorCode = lambda: state, lambda: code

    class Wrapped(Exception):
        def __init__(self, cause):
            self.java_exception = type("Outer", (), {"getCause": lambda _: cause})()

    for state, code, missing in (("42P01", 0, True), ("42S02", 1146, True), ("42000", 942, True),
                                 ("3D000", 0, False), ("28000", 1045, False), ("42000", 1049, False)):
        assert reports_missing_table(Wrapped(SqlError(state, code))) is missing
    assert not reports_missing_table(ValueError("table does not exist"))
