"""Session helpers: shared folder, scratch paths, databases, materialization."""

from __future__ import annotations

from cardwise.session import materialize, scratch_database, scratch_path, shared_root


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_paths_are_new_each_time(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(shared_root(spark))


def test_scratch_database_lives_under_the_shared_folder(spark):
    name = scratch_database(spark, "t")
    location = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE `{name}`").collect()}["Location"]
    assert shared_root(spark).replace("file:", "") in location


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS m")
    back = materialize(df, "copy")
    assert sorted(back.collect()) == sorted(df.collect())
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString()
