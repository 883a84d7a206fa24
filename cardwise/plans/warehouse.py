"""Queries that load and clean the transaction warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardwise.operators import loads, tables
from cardwise.plans.tables import load, table_path
from cardwise.session import scratch_database
from cardwise.sources.files import EmptyInputError
from cardwise.sources.targets import CatalogTarget, PathTarget

AS_OF = dt.date(2025, 1, 1)
EVENT_TIME = "trans_date_trans_time"

# The raw export's declared layout; reading with it avoids schema inference
# and fails loudly if a file drifts from it.
RAW_TXN_SCHEMA = StructType([
    StructField("row_id", LongType()),
    StructField("trans_date_trans_time", TimestampNTZType()),
    StructField("cc_num", StringType()),
    StructField("merchant", StringType()),
    StructField("category", StringType()),
    StructField("amt", DoubleType()),
    StructField("first", StringType()),
    StructField("last", StringType()),
    StructField("gender", StringType()),
    StructField("street", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("zip", IntegerType()),
    StructField("lat", DoubleType()),
    StructField("long", DoubleType()),
    StructField("city_pop", IntegerType()),
    StructField("job", StringType()),
    StructField("dob", StringType()),
    StructField("trans_num", StringType()),
    StructField("unix_time", LongType()),
    StructField("merch_lat", DoubleType()),
    StructField("merch_long", DoubleType()),
    StructField("is_fraud", IntegerType()),
])

# Birth dates that parse as yyyy-MM-dd, the rule the cleaning job applies.
DOB_SQL = ("CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "THEN TRY_CAST(dob AS DATE) END")

CLEAN_TRANSACTIONS_SQL = f"""
SELECT row_id AS id, trans_date_trans_time, merchant, coalesce(category, 'travel') AS category,
       amt, "first" AS first_name, "last" AS last_name, gender, street, city, state, zip, lat,
       long, city_pop AS population, job, {DOB_SQL} AS dob, trans_num, unix_time, merch_lat,
       merch_long, is_fraud,
       CAST(trunc(date_diff('day', {DOB_SQL}, DATE '2025-01-01') / 365) AS INTEGER) AS Age,
       CAST(trans_date_trans_time AS DATE) AS Date
FROM card_txns
"""


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with its declared schema; missing input is an error."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.schema(RAW_TXN_SCHEMA).parquet(table_path(data_dir, "card_txns"))
    except AnalysisException as exc:
        raise EmptyInputError(f"no transaction export in {data_dir}") from exc
    return df


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions cleaned for the warehouse (as of 2025-01-01)."""
    return loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF)


def _db_target(spark: SparkSession, purpose: str, table: str) -> CatalogTarget:
    return CatalogTarget(spark, f"{scratch_database(spark, purpose)}.{table}")


def initial_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 days of the export loaded into a fresh target table."""
    target = _db_target(spark, "window_load", "transactions")
    loads.initial_window_load(read_raw_export(spark, data_dir), target, EVENT_TIME, days=100)
    return target.read()


INITIAL_WINDOW_LOAD_SQL = """
SELECT * FROM card_txns
WHERE trans_date_trans_time >= (SELECT min(trans_date_trans_time) FROM card_txns)
  AND trans_date_trans_time < (SELECT min(trans_date_trans_time) FROM card_txns) + INTERVAL 100 DAY
"""


def next_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the initial load, the next 60 days appended; returns the appended rows."""
    source = read_raw_export(spark, data_dir)
    target = _db_target(spark, "window_load", "transactions")
    loads.initial_window_load(source, target, EVENT_TIME, days=100)
    result = loads.next_window_load(source, target, EVENT_TIME, days=60)
    return result.rows


NEXT_WINDOW_LOAD_SQL = """
WITH s AS (SELECT min(trans_date_trans_time) AS start FROM card_txns),
h AS (SELECT max(trans_date_trans_time) AS hwm FROM card_txns, s
      WHERE trans_date_trans_time >= start AND trans_date_trans_time < start + INTERVAL 100 DAY)
SELECT card_txns.* FROM card_txns, h
WHERE trans_date_trans_time > hwm AND trans_date_trans_time <= hwm + INTERVAL 60 DAY
"""


def windowed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export loaded window by window, each row with its batch number."""
    target = _db_target(spark, "backfill", "transactions")
    result = loads.windowed_backfill(read_raw_export(spark, data_dir), target, EVENT_TIME,
                                     first_days=100, days=60)
    return result.rows.select("row_id", EVENT_TIME, "cc_num", "amt", "trans_num", "is_fraud",
                              "batch")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest event time and row count of a loaded target."""
    target = PathTarget(spark, table_path(data_dir, "card_txns"))
    return loads.high_water_mark(target, EVENT_TIME)


HIGH_WATER_MARK_SQL = """
SELECT max(trans_date_trans_time) AS hwm, count(*) AS rows FROM card_txns
"""


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the transaction table, clean it and replace the warehouse table."""
    source = read_raw_export(spark, data_dir)
    target = _db_target(spark, "warehouse", "transactions_clean")
    def clean(df: DataFrame) -> DataFrame:
        return loads.clean_transactions(df, as_of=AS_OF)

    loads.full_load(source, target, clean)
    return target.read()


WAREHOUSE_FULL_LOAD_SQL = CLEAN_TRANSACTIONS_SQL


def latest_cardholder_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's current record from the cardholder change log."""
    return loads.latest_version(load(spark, data_dir, "cardholders"), "cc_num", "last_updated")


LATEST_CARDHOLDER_VERSION_SQL = """
SELECT DISTINCT c.* FROM cardholders c
JOIN (SELECT cc_num, max(last_updated) AS m FROM cardholders GROUP BY cc_num) l
  ON c.cc_num IS NOT DISTINCT FROM l.cc_num AND c.last_updated IS NOT DISTINCT FROM l.m
"""


def cardholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cardholder change log as a history table: one row per card and unchanged period."""
    target = CatalogTarget(spark, f"{scratch_database(spark, 'history')}.cardholder_history")
    target.overwrite(loads.version_history(load(spark, data_dir, "cardholders"), "cc_num", "last_updated"))
    return target.read()


_RECORD = '"first", "last", gender, street, city, state, zip, lat, "long", city_pop, job, dob'

CARDHOLDER_HISTORY_SQL = f"""
WITH r AS (SELECT cc_num, last_updated, row({_RECORD}) AS record, {_RECORD} FROM cardholders
           QUALIFY row_number() OVER (PARTITION BY cc_num, last_updated
                                      ORDER BY {_RECORD.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1),
p AS (SELECT * FROM r
      WINDOW w AS (PARTITION BY cc_num ORDER BY last_updated)
      QUALIFY row_number() OVER w = 1 OR record IS DISTINCT FROM lag(record) OVER w)
SELECT cc_num, {_RECORD}, last_updated AS valid_from,
       lead(last_updated) OVER (PARTITION BY cc_num ORDER BY last_updated) AS valid_to,
       lead(last_updated) OVER (PARTITION BY cc_num ORDER BY last_updated) IS NULL AS is_current
FROM p
"""


def cardholder_table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card's current record, kept up to date month by month from the change log.

    Batch 0 holds all changes before 2024, batch n those of the n-th month from then on.
    """
    changes = load(spark, data_dir, "cardholders")
    name = f"{scratch_database(spark, 'cards')}.cardholders_current"
    tables.keyed_table(spark, name, changes.schema, "cc_num")
    last = changes.agg(F.max("last_updated")).first()[0]
    start, number = None, 0
    while last is not None and (start is None or start <= last):
        end = dt.datetime(2024 + number // 12, number % 12 + 1, 1)
        batch = changes.filter(F.col("last_updated") < F.lit(end))
        tables.merge_batch(batch if start is None else batch.filter(F.col("last_updated") >= F.lit(start)),
                           name, "last_updated", number)
        start, number = end, number + 1
    return spark.table(name).drop("part")


CARDHOLDER_TABLE_UPKEEP_SQL = """
WITH b AS (SELECT *, CASE WHEN last_updated < TIMESTAMP '2024-01-01' THEN 0
                          ELSE (year(last_updated) - 2024) * 12 + month(last_updated) END AS batch FROM cardholders),
p AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY cc_num, batch ORDER BY last_updated DESC,
        "first" NULLS FIRST, "last" NULLS FIRST, gender NULLS FIRST, street NULLS FIRST, city NULLS FIRST,
        state NULLS FIRST, zip NULLS FIRST, lat NULLS FIRST, long NULLS FIRST, city_pop NULLS FIRST,
        job NULLS FIRST, dob NULLS FIRST) = 1),
r AS (SELECT *, row("first", "last", gender, street, city, state, zip, lat, long, city_pop, job, dob) AS record FROM p),
c AS (SELECT *, lag(batch) OVER w IS NOT NULL AND record IS DISTINCT FROM lag(record) OVER w AS changed
      FROM r WINDOW w AS (PARTITION BY cc_num ORDER BY batch)),
m AS (SELECT *, min(batch) OVER (PARTITION BY cc_num) AS inserted_in,
             max(CASE WHEN changed THEN batch END) OVER (PARTITION BY cc_num) AS changed_last,
             row_number() OVER (PARTITION BY cc_num ORDER BY batch DESC) AS age FROM c)
SELECT cc_num, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job, dob, last_updated,
       inserted_in, coalesce(changed_last, inserted_in) AS changed_in FROM m WHERE age = 1
"""
