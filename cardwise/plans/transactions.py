"""Queries over the raw card transaction export (``card_txns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.columns import aggregate_literals, clean_category
from cardwise.operators import transactions as tx
from cardwise.operators.cleaning import filter_time_range
from cardwise.operators.relational import count_rows as count_rows_op
from cardwise.operators.relational import distinct_values, union_all, union_distinct
from cardwise.operators.tables import key_violations as key_violations_op
from cardwise.plans.tables import load
from cardwise.session import scratch_database
from cardwise.sources.targets import CatalogTarget

EVENT_TIME = "trans_date_trans_time"


def first_100_days_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned category: rows, frauds and spend in the first 100 days."""
    txns = load(spark, data_dir, "card_txns")
    start = aggregate_literals(txns, start=F.min(EVENT_TIME))["start"]
    window = filter_time_range(txns, EVENT_TIME, start,
                               start + F.make_dt_interval(F.lit(100)), closed="left")
    return (window.groupBy(clean_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("is_fraud") == 1).alias("frauds"),
                 F.sum("amt").alias("spend")))


FIRST_100_DAYS_CATEGORY_SUMMARY_SQL = """
SELECT coalesce(category, 'travel') AS category,
       count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       sum(amt) AS spend
FROM card_txns
WHERE trans_date_trans_time >= (SELECT min(trans_date_trans_time) FROM card_txns)
  AND trans_date_trans_time < (SELECT min(trans_date_trans_time) FROM card_txns) + INTERVAL 100 DAY
GROUP BY 1
"""


def daily_category_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions, frauds and fraud rate per category, copies once."""
    return tx.daily_category_fraud_rate(load(spark, data_dir, "card_txns"))


DAILY_CATEGORY_FRAUD_RATE_SQL = """
WITH t AS (
  SELECT DISTINCT trans_num, CAST(trans_date_trans_time AS DATE) AS day,
         coalesce(category, 'travel') AS category, is_fraud
  FROM card_txns WHERE trans_date_trans_time IS NOT NULL)
SELECT day, category, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM t GROUP BY day, category
"""


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 merchants with the most fraudulent transactions."""
    return tx.merchant_fraud_ranking(load(spark, data_dir, "card_txns"), k=20)


MERCHANT_FRAUD_RANKING_SQL = """
WITH t AS (SELECT DISTINCT merchant, trans_num, is_fraud, amt FROM card_txns
           WHERE merchant IS NOT NULL),
m AS (SELECT merchant, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
             count(*) AS transactions,
             sum(amt) FILTER (WHERE is_fraud = 1) AS fraud_amount
      FROM t GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY frauds DESC, merchant ASC) AS INTEGER) AS rank,
       merchant, frauds, transactions, fraud_amount
FROM m ORDER BY frauds DESC, merchant ASC LIMIT 20
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived at least an hour behind an already seen later event."""
    return tx.late_arrivals(load(spark, data_dir, "card_txns"), min_lag_seconds=3600)


LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT row_id, trans_date_trans_time AS ts FROM card_txns),
w AS (SELECT row_id, ts, max(ts) OVER (ORDER BY row_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT row_id, ts AS trans_date_trans_time, seen AS seen_before,
       CAST((epoch_us(seen) - epoch_us(ts)) // 1000000 AS BIGINT) AS late_seconds
FROM w WHERE ts IS NOT NULL AND seen IS NOT NULL AND seen - ts >= INTERVAL 1 HOUR
"""


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction numbers occurring more than once, with copy counts."""
    return tx.duplicate_transactions(load(spark, data_dir, "card_txns"))


DUPLICATE_TRANSACTIONS_SQL = """
WITH w AS (SELECT *, count(*) AS n FROM card_txns GROUP BY ALL)
SELECT trans_num, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants,
       min(row_id) AS first_row_id
FROM w GROUP BY trans_num HAVING sum(n) > 1
"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated values of the declared key ``row_id``."""
    return key_violations_op(load(spark, data_dir, "card_txns"), "row_id")


KEY_VIOLATIONS_SQL = """
SELECT row_id, count(*) AS occurrences,
       CASE WHEN row_id IS NULL THEN 'null' ELSE 'repeated' END AS problem
FROM card_txns GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
"""


def card_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: transactions, spend, frauds, first/last activity, merchants."""
    return tx.card_spend_profile(load(spark, data_dir, "card_txns"))


CARD_SPEND_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT trans_num, cc_num, amt, is_fraud, trans_date_trans_time AS ts,
                           merchant FROM card_txns)
SELECT cc_num, count(*) AS transactions, sum(amt) AS spend,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT merchant) AS merchants
FROM t GROUP BY cc_num
"""


def txn_cardholder_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with the cardholder record in effect at its time."""
    txns = load(spark, data_dir, "card_txns")
    holders = load(spark, data_dir, "cardholders")
    return tx.asof_attach(
        txns, holders, key="cc_num", ts=EVENT_TIME, stamp="last_updated",
        carry=[("city", "holder_city"), ("job", "holder_job")],
        keep=["row_id", "trans_num", "cc_num", EVENT_TIME, "amt"])


TXN_CARDHOLDER_ASOF_SQL = """
WITH v AS (SELECT DISTINCT * FROM cardholders),
m AS (SELECT t.row_id, t.trans_num, t.cc_num, t.trans_date_trans_time, t.amt,
             v.last_updated, v.city, v.job,
             max(v.last_updated) OVER (PARTITION BY t.row_id, t.trans_num, t.cc_num,
                 t.trans_date_trans_time, t.amt, t.copy_no) AS best, t.copy_no
      FROM (SELECT *, row_number() OVER () AS copy_no FROM card_txns) t
      LEFT JOIN v ON v.cc_num = t.cc_num AND v.last_updated <= t.trans_date_trans_time)
SELECT row_id, trans_num, cc_num, trans_date_trans_time, amt,
       last_updated AS version_time, city AS holder_city, job AS holder_job
FROM m WHERE last_updated IS NULL OR last_updated = best
"""


def top_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest transactions by amount, copies once."""
    return tx.top_transactions(load(spark, data_dir, "card_txns"), k=100)


TOP_TRANSACTIONS_SQL = """
WITH d AS (SELECT DISTINCT row_id, trans_num, cc_num, merchant, amt FROM card_txns)
SELECT CAST(row_number() OVER (ORDER BY amt DESC NULLS LAST, row_id) AS INTEGER) AS rank,
       row_id, trans_num, cc_num, merchant, amt
FROM d ORDER BY amt DESC NULLS LAST, row_id LIMIT 100
"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds, NULL categories and distinct transaction numbers."""
    txns = load(spark, data_dir, "card_txns")
    return count_rows_op(
        txns,
        conditions={"frauds": F.col("is_fraud") == 1, "null_category": F.col("category").isNull()},
        aggregates={"distinct_transactions": F.count_distinct("trans_num")})


COUNT_ROWS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       count(*) FILTER (WHERE category IS NULL) AS null_category,
       count(DISTINCT trans_num) AS distinct_transactions
FROM card_txns
"""


def txn_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest event time."""
    txns = load(spark, data_dir, "card_txns")
    return txns.agg(F.min(EVENT_TIME).alias("first_ts"), F.max(EVENT_TIME).alias("last_ts"))


TXN_TIME_BOUNDS_SQL = """
SELECT min(trans_date_trans_time) AS first_ts, max(trans_date_trans_time) AS last_ts
FROM card_txns
"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category texts, NULL included."""
    return distinct_values(load(spark, data_dir, "card_txns"), "category")


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM card_txns"


def _slices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    txns = load(spark, data_dir, "card_txns").select("row_id", EVENT_TIME, "cc_num", "amt")
    a = filter_time_range(txns, EVENT_TIME, F.lit("2023-01-01").cast("timestamp_ntz"),
                          F.lit("2023-07-01").cast("timestamp_ntz"))
    b = filter_time_range(txns, EVENT_TIME, F.lit("2023-04-01").cast("timestamp_ntz"),
                          F.lit("2023-10-01").cast("timestamp_ntz"))
    return a, b


def union_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two overlapping half-year slices concatenated, duplicates kept."""
    return union_all(*_slices(spark, data_dir))


UNION_ALL_WINDOWS_SQL = """
SELECT row_id, trans_date_trans_time, cc_num, amt FROM card_txns
WHERE trans_date_trans_time >= TIMESTAMP '2023-01-01' AND trans_date_trans_time < TIMESTAMP '2023-07-01'
UNION ALL
SELECT row_id, trans_date_trans_time, cc_num, amt FROM card_txns
WHERE trans_date_trans_time >= TIMESTAMP '2023-04-01' AND trans_date_trans_time < TIMESTAMP '2023-10-01'
"""


def union_distinct_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of the two slices."""
    return union_distinct(*_slices(spark, data_dir))


UNION_DISTINCT_WINDOWS_SQL = UNION_ALL_WINDOWS_SQL.replace("UNION ALL", "UNION")


def approx_distinct_cards_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct cards per merchant (HyperLogLog++, 1% error)."""
    txns = load(spark, data_dir, "card_txns")
    return tx.approx_distinct_per_group(txns, "merchant", "cc_num", rsd=0.01)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category."""
    txns = load(spark, data_dir, "card_txns")
    out = tx.approx_quantiles(txns, clean_category("category"), "amt",
                              [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return out.withColumnRenamed("_g", "category")


def active_cards_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active cards per day, week, month and since the start, from stored daily summaries."""
    stored = CatalogTarget(spark, f"{scratch_database(spark, 'activity')}.daily_cards")
    stored.overwrite(tx.daily_card_summaries(load(spark, data_dir, "card_txns")))
    return tx.active_cards(stored.read(), [("cards_1", 1), ("cards_7", 7), ("cards_30", 30), ("cards_all", None)])


def card_travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and speed from the card's previous purchase; spots cards used in two distant places."""
    return tx.card_travel_speed(load(spark, data_dir, "card_txns"))


CARD_TRAVEL_SPEED_SQL = """
WITH t AS (SELECT row_id, any_value(cc_num) AS cc_num, any_value(trans_date_trans_time) AS ts,
                  any_value(merch_lat) AS lat, any_value(merch_long) AS long FROM card_txns GROUP BY row_id),
p AS (SELECT *, lag(row_id) OVER w AS previous_row_id, lag(ts) OVER w AS ts_0, lag(lat) OVER w AS lat_0,
             lag(long) OVER w AS long_0 FROM t WINDOW w AS (PARTITION BY cc_num ORDER BY ts, row_id)),
c AS (SELECT *, pow(sin(radians(lat - lat_0) / 2), 2)
               + cos(radians(lat_0)) * cos(radians(lat)) * pow(sin(radians(long - long_0) / 2), 2) AS chord
      FROM p WHERE previous_row_id IS NOT NULL),
d AS (SELECT row_id, cc_num, previous_row_id, date_diff('microsecond', ts_0, ts) / 1e6 AS seconds,
             2 * 6371 * asin(sqrt(CASE WHEN chord > 1 THEN 1 ELSE chord END)) AS km FROM c)
SELECT *, CASE WHEN seconds <> 0 THEN km / (seconds / 3600) END AS speed_kmh FROM d
"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's activity in the preceding hour and day."""
    return tx.card_velocity(load(spark, data_dir, "card_txns"))


CARD_VELOCITY_SQL = """
WITH t AS (SELECT trans_num, max(cc_num) AS cc_num, max(trans_date_trans_time) AS ts,
                  max(amt) AS amt, max(is_fraud) AS is_fraud
           FROM card_txns GROUP BY trans_num)
SELECT trans_num, cc_num, ts AS trans_date_trans_time, amt, is_fraud,
       CASE WHEN ts IS NOT NULL THEN count(amt) OVER h END AS txns_1h,
       CASE WHEN ts IS NOT NULL THEN coalesce(sum(amt) OVER h, 0) END AS spend_1h,
       CASE WHEN ts IS NOT NULL THEN count(amt) OVER d END AS txns_24h,
       CASE WHEN ts IS NOT NULL THEN coalesce(sum(amt) OVER d, 0) END AS spend_24h
FROM t
WINDOW h AS (PARTITION BY cc_num ORDER BY ts
             RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d AS (PARTITION BY cc_num ORDER BY ts
             RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per hour of day and category, copies once."""
    return tx.fraud_rate_by_hour(load(spark, data_dir, "card_txns"))


FRAUD_RATE_BY_HOUR_SQL = """
WITH t AS (
  SELECT DISTINCT trans_num, CAST(hour(trans_date_trans_time) AS INTEGER) AS hour,
         coalesce(category, 'travel') AS category, is_fraud
  FROM card_txns WHERE trans_date_trans_time IS NOT NULL)
SELECT hour, category, count(*) AS transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM t GROUP BY hour, category
"""


def merchant_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and category: transactions, share of the merchant, fraud rate."""
    return tx.merchant_category_mix(load(spark, data_dir, "card_txns"))


MERCHANT_CATEGORY_MIX_SQL = """
WITH t AS (SELECT DISTINCT merchant, coalesce(category, 'travel') AS category, trans_num, is_fraud
           FROM card_txns WHERE merchant IS NOT NULL),
m AS (SELECT merchant, category, count(*) AS transactions,
             count(*) FILTER (WHERE is_fraud = 1) AS frauds FROM t GROUP BY merchant, category)
SELECT merchant, category, transactions,
       transactions / sum(transactions) OVER (PARTITION BY merchant) AS share,
       frauds / transactions AS fraud_rate
FROM m
"""


def daily_totals_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's totals as first reported and in the end, and when late transactions stopped changing them."""
    return tx.daily_totals_restated(load(spark, data_dir, "card_txns"))


DAILY_TOTALS_RESTATED_SQL = """
WITH t AS (SELECT row_id, any_value(trans_date_trans_time) AS ts, any_value(amt) AS amt FROM card_txns GROUP BY row_id),
s AS (SELECT CAST(ts AS DATE) AS date, amt, CAST(max(ts) OVER (ORDER BY row_id) AS DATE) AS delivery FROM t)
SELECT date, count(*) FILTER (WHERE delivery = date) AS reported_transactions,
       coalesce(sum(amt) FILTER (WHERE delivery = date), 0) AS reported_amount,
       count(*) AS final_transactions, sum(amt) AS final_amount, max(delivery) AS settled_on
FROM s GROUP BY date
"""
