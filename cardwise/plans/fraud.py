"""Fraud model, evaluation and exploratory statistics queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import explore, investigation, loads, metrics, model
from cardwise.operators import transactions as tx
from cardwise.plans.tables import load
from cardwise.plans.warehouse import AS_OF, CLEAN_TRANSACTIONS_SQL
from cardwise.session import materialize, scratch_database, scratch_path
from cardwise.sources.targets import CatalogTarget

CAP = 10_000
SEED = 42

# The rebalanced set of the raw export: every fraud row plus the first
# 10,000 legitimate rows by row_id, with the cleaned columns.
REBALANCED_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
reb AS (SELECT * FROM c WHERE is_fraud = 1
        UNION ALL
        (SELECT * FROM c WHERE is_fraud = 0 ORDER BY id LIMIT {CAP}))
"""


def rebalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, all frauds plus the first 10,000 others by id.

    The set feeds several aggregates (bounds, class statistics, the main
    pass), so it is written to the shared folder once and read back.
    """
    clean = loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF)
    return materialize(model.cap_majority_class(clean, "is_fraud", "id", CAP), "rebalanced")


def cap_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud row plus at most 10,000 legitimate rows by smallest row_id."""
    txns = load(spark, data_dir, "card_txns").select("row_id", "amt", "is_fraud")
    return model.cap_majority_class(txns, "is_fraud", "row_id", CAP)


CAP_MAJORITY_CLASS_SQL = f"""
SELECT row_id, amt, is_fraud FROM card_txns WHERE is_fraud = 1
UNION ALL
(SELECT row_id, amt, is_fraud FROM card_txns WHERE is_fraud = 0 ORDER BY row_id LIMIT {CAP})
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's split, 'train' or 'test', about 80/20 by seeded row_id hash."""
    txns = load(spark, data_dir, "card_txns")
    return txns.select("row_id", model.split_column("row_id", 0.2, SEED).alias("split"))


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, complete, rebalanced rows, written once to the shared folder:
    they feed the split, the fit, the evaluation and the scored table."""
    clean = loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF)
    complete = model.drop_incomplete(clean)
    return materialize(model.cap_majority_class(complete, "is_fraud", "id", CAP), "prepared")


def save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the classifier on the training split of the table as it is now; returns where it is saved."""
    train, _ = model.train_test_split(_prepared(spark, data_dir), "id", (0.8, 0.2), SEED)
    path = scratch_path(spark, "fraud-model")
    model.train_classifier(train, model.FEATURES, "is_fraud", max_iter=10).save(path)
    return path


def fitted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier."""
    return PipelineModel.load(save_model(spark, data_dir))


def fraud_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, rebalance, train, evaluate on the test split and write scored rows.

    The cleaned warehouse table is written first and read back; the fitted
    model is saved under the shared folder; every
    rebalanced row is written with its prediction to a predictions table.
    """
    db = scratch_database(spark, "fraud")
    warehouse = CatalogTarget(spark, f"{db}.transactions_clean")
    loads.full_load(load(spark, data_dir, "card_txns"), warehouse,
                    lambda df: loads.clean_transactions(df, as_of=AS_OF))
    result = model.fraud_pipeline(spark, warehouse.read(), model.FEATURES, "is_fraud", "id",
                                  CAP, SEED, max_iter=10)
    result.model.write().overwrite().save(scratch_path(spark, "fraud-model"))
    CatalogTarget(spark, f"{db}.predictions").overwrite(result.scored)
    return result.evaluation


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the fraud classifier; returns its intercept and coefficients."""
    return model.coefficients(spark, fitted_model(spark, data_dir))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete cleaned transaction scored; written to a predictions table."""
    clean = loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF)
    scored = model.score_table(fitted_model(spark, data_dir), model.drop_incomplete(clean))
    target = CatalogTarget(spark, f"{scratch_database(spark, 'scores')}.predictions")
    target.overwrite(scored)
    return target.read()


def alert_scores(fitted: PipelineModel, as_of: dt.date) -> Callable[[DataFrame], DataFrame]:
    """For raw transactions, batch or stream: the fraud probability and whether it calls for an alert."""
    def score(txns: DataFrame) -> DataFrame:
        scored = model.probability_or_null(fitted, loads.clean_transactions(txns, as_of=as_of))
        return scored.select("id", "trans_num", loads.EVENT_TIME, "amt", "probability",
                             (F.col("probability") > 0.5).alias("alert"))
    return score


#: What a card did in the hour and the day before a transaction, as features.
BEHAVIOUR = ("hour_count", "hour_sum", "day_count", "day_sum")


def fraud_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does it help to know the time of day and what the card did before?

    Two classifiers learn from the same training rows, all of them, with
    classes of equal weight: 'base' from the usual features, 'behaviour' also
    from the hour and the card's transactions and spend in the hour and day
    before. One row of figures each, on the same test rows. Both are saved.
    """
    txns = load(spark, data_dir, "card_txns").dropDuplicates(["row_id"])
    moves = tx.trailing_totals(txns, "cc_num", loads.EVENT_TIME, "amt", [("hour", 3600), ("day", 86400)])
    clean = loads.clean_transactions(moves, as_of=AS_OF).withColumn("hour", F.hour(loads.EVENT_TIME))
    complete = model.drop_incomplete(clean, [*model.FEATURES, "hour", *BEHAVIOUR]).select(
        "id", "is_fraud", *model.FEATURES, "hour", *BEHAVIOUR)
    train, test = model.train_test_split(materialize(complete, "behaviour"), "id", (0.8, 0.2), SEED)
    weighted = model.equal_class_weights(train)
    found = []
    for name, features, categories in (("base", model.FEATURES, ()), ("behaviour", (*model.FEATURES, *BEHAVIOUR), ("hour",))):
        fitted = model.train_classifier(weighted, features, max_iter=50, categories=categories, weight="weight")
        fitted.save(scratch_path(spark, f"fraud-model-{name}"))
        scored = materialize(model.fraud_probability(fitted, test).select("is_fraud", "prediction", "probability"), "scores")
        counts = metrics.confusion_matrix(scored, "is_fraud", "prediction")
        # Three tables of one row each.
        found.append(counts.join(metrics.classification_metrics(counts)).join(
            metrics.roc_auc(scored, "is_fraud", "probability").select("auc")).select(F.lit(name).alias("model"), "*"))
    return found[0].unionByName(found[1])


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored transactions predicted as fraud."""
    return model.flagged_rows(score_table(spark, data_dir))


def roc_auc_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the fraud label with the amount as score."""
    return metrics.roc_auc(load(spark, data_dir, "card_txns"), "is_fraud", "amt")


ROC_AUC_BY_AMOUNT_SQL = """
WITH d AS (SELECT amt AS s, is_fraud AS y FROM card_txns
           WHERE is_fraud IN (0, 1) AND amt IS NOT NULL),
r AS (SELECT y, rank() OVER (ORDER BY s) AS lo, count(*) OVER (PARTITION BY s) AS ties FROM d),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n,
             sum(CASE WHEN y = 1 THEN lo + (ties - 1) / 2.0 END) AS rs FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc,
       p AS positives, n AS negatives FROM t
"""


def amount_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of amount per fraud class, scaled by class share."""
    return explore.density_by_class(rebalanced_transactions(spark, data_dir), "amt", "is_fraud")


AMOUNT_DENSITY_BY_CLASS_SQL = REBALANCED_SQL + """,
v AS (SELECT is_fraud, amt FROM reb WHERE amt IS NOT NULL),
tot AS (SELECT count(*) AS total FROM v),
st AS (SELECT is_fraud, count(*) AS n, stddev_samp(amt) AS sd, min(amt) AS mn, max(amt) AS mx
       FROM v GROUP BY is_fraud HAVING count(*) >= 2 AND stddev_samp(amt) > 0),
g AS (SELECT is_fraud, sd * pow(n, -0.2) AS h, mn - 3 * sd * pow(n, -0.2) AS lo,
             mx + 3 * sd * pow(n, -0.2) AS hi FROM st),
grid AS (SELECT is_fraud, h, CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 199 AS x
         FROM g, range(200) r(p))
SELECT grid.is_fraud, point, x,
       sum(exp(-0.5 * ((x - amt) / h) * ((x - amt) / h))) / sqrt(2 * pi()) / (h * total) AS density
FROM grid JOIN v ON v.is_fraud = grid.is_fraud, tot
GROUP BY grid.is_fraud, point, x, h, total
"""


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of cardholder age per fraud class."""
    return explore.box_stats(rebalanced_transactions(spark, data_dir), "Age", "is_fraud")


AGE_BOX_STATS_SQL = REBALANCED_SQL + """,
v AS (SELECT is_fraud, Age FROM reb WHERE Age IS NOT NULL),
q AS (SELECT is_fraud, count(*) AS n, quantile_cont(Age, 0.25) AS q1,
             quantile_cont(Age, 0.5) AS median, quantile_cont(Age, 0.75) AS q3
      FROM v GROUP BY is_fraud)
SELECT q.is_fraud, n, q1, median, q3,
       min(Age) FILTER (WHERE Age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(Age) FILTER (WHERE Age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE Age < q1 - 1.5 * (q3 - q1) OR Age > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q ON v.is_fraud = q.is_fraud
GROUP BY q.is_fraud, n, q1, median, q3
"""


def population_amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 histogram of city population against amount per fraud class."""
    return explore.scatter_bins(rebalanced_transactions(spark, data_dir), "population", "amt",
                                "is_fraud", bins=50)


POPULATION_AMOUNT_BINS_SQL = REBALANCED_SQL + """,
v AS (SELECT is_fraud, CAST(population AS DOUBLE) AS x, amt AS y FROM reb
      WHERE population IS NOT NULL AND amt IS NOT NULL),
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM v)
SELECT is_fraud,
       CAST(CASE WHEN xh = xl THEN 0 ELSE least(floor((x - xl) / (xh - xl) * 50), 49) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yh = yl THEN 0 ELSE least(floor((y - yl) / (yh - yl) * 50), 49) END AS INTEGER) AS y_bin,
       count(*) AS count
FROM v, b GROUP BY ALL
"""

CORRELATION_COLUMNS = ["is_fraud", "amt", "zip", "Age", "population"]


def fraud_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among label, amount, zip, age and population."""
    return explore.correlation_matrix(rebalanced_transactions(spark, data_dir),
                                      CORRELATION_COLUMNS)


FRAUD_CORRELATION_MATRIX_SQL = REBALANCED_SQL + """,
l AS (SELECT i, CAST(CASE i WHEN 0 THEN is_fraud WHEN 1 THEN amt WHEN 2 THEN zip
                             WHEN 3 THEN Age ELSE population END AS DOUBLE) AS v, rid
      FROM (SELECT *, row_number() OVER () AS rid FROM reb), range(5) r(i)),
p AS (SELECT a.i AS ia, b.i AS ib, a.v AS va, b.v AS vb FROM l a JOIN l b ON a.rid = b.rid
      WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
s AS (SELECT ia, ib, count(*) AS pairs, var_pop(va) AS xa, var_pop(vb) AS xb,
             corr(va, vb) AS r FROM p GROUP BY ia, ib)
SELECT ['is_fraud', 'amt', 'zip', 'Age', 'population'][ia + 1] AS col_a,
       ['is_fraud', 'amt', 'zip', 'Age', 'population'][ib + 1] AS col_b,
       CASE WHEN pairs >= 2 AND xa > 0 AND xb > 0 THEN (CASE WHEN ia = ib THEN 1.0 ELSE r END) END AS r,
       pairs
FROM s
"""


def fraud_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label, raw and after rebalancing."""
    txns = load(spark, data_dir, "card_txns").select("row_id", "is_fraud")
    raw = txns.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("count"))
    rebalanced = (model.cap_majority_class(txns, "is_fraud", "row_id", CAP)
                  .groupBy("is_fraud").agg(F.count(F.lit(1)).alias("count")))
    return (raw.select(F.lit("raw").alias("stage"), "is_fraud", "count")
            .unionByName(rebalanced.select(F.lit("rebalanced").alias("stage"), "is_fraud", "count")))


FRAUD_CLASS_COUNTS_SQL = f"""
SELECT 'raw' AS stage, is_fraud, count(*) AS count FROM card_txns GROUP BY is_fraud
UNION ALL
SELECT 'rebalanced', is_fraud, count(*) FROM (
  SELECT is_fraud FROM card_txns WHERE is_fraud = 1
  UNION ALL
  (SELECT is_fraud FROM card_txns WHERE is_fraud = 0 ORDER BY row_id LIMIT {CAP}))
GROUP BY is_fraud
"""


def _all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF)


def _over_all_rows(sql: str) -> str:
    return sql.replace(REBALANCED_SQL, f"WITH reb AS ({CLEAN_TRANSACTIONS_SQL})")


def full_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of amount per fraud class over all transactions; next to nothing (below 1e-30) reads 0."""
    curve = explore.density_by_class(_all_transactions(spark, data_dir), "amt", "is_fraud", reach=14)
    return curve.withColumn("density", F.when(F.col("density") < 1e-30, 0.0).otherwise(F.col("density")))


FULL_AMOUNT_DENSITY_SQL = f"""
SELECT is_fraud, point, x, CASE WHEN density < 1e-30 THEN 0 ELSE density END AS density
FROM ({_over_all_rows(AMOUNT_DENSITY_BY_CLASS_SQL)})
"""


def full_age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of cardholder age per fraud class over all transactions."""
    return explore.box_stats(_all_transactions(spark, data_dir), "Age", "is_fraud")


FULL_AGE_BOX_STATS_SQL = _over_all_rows(AGE_BOX_STATS_SQL)


def full_population_amount_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 x 50 histogram of city population against amount per fraud class over all transactions."""
    return explore.scatter_bins(_all_transactions(spark, data_dir), "population", "amt", "is_fraud", bins=50)


FULL_POPULATION_AMOUNT_BINS_SQL = _over_all_rows(POPULATION_AMOUNT_BINS_SQL)


def full_fraud_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among label, amount, zip, age and population over all transactions."""
    return explore.correlation_matrix(_all_transactions(spark, data_dir), CORRELATION_COLUMNS)


FULL_FRAUD_CORRELATIONS_SQL = _over_all_rows(FRAUD_CORRELATION_MATRIX_SQL)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud label and the cleaned category of each transaction as numbers from 0, for a classifier."""
    txns = load(spark, data_dir, "card_txns").select(
        "row_id", "is_fraud", F.coalesce("category", F.lit("travel")).alias("category"))
    labelled = model.index_label(txns, "is_fraud", "label")
    return (model.index_label(labelled, "category", "category_index", order="frequencyDesc")
            .select("row_id", "is_fraud", "label", "category", "category_index"))


LABEL_INDEX_SQL = """
WITH t AS (SELECT row_id, is_fraud, coalesce(category, 'travel') AS category FROM card_txns),
c AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS place FROM t GROUP BY category)
SELECT row_id, is_fraud, CAST(dense_rank() OVER (ORDER BY is_fraud) - 1 AS DOUBLE) AS label, category,
       CAST(place AS DOUBLE) AS category_index
FROM t JOIN c USING (category)
"""


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where cards shopped unusually often in the 30 days before their first fraud."""
    return investigation.compromise_points(load(spark, data_dir, "card_txns"))


COMPROMISE_POINTS_SQL = """
WITH t AS (SELECT row_id, any_value(cc_num) AS cc_num, max(merchant) AS merchant, any_value(is_fraud) AS is_fraud,
                  any_value(trans_date_trans_time) AS ts FROM card_txns GROUP BY row_id),
f AS (SELECT cc_num, min(ts) AS fraud FROM t WHERE is_fraud = 1 GROUP BY cc_num),
v AS (SELECT merchant, t.cc_num, coalesce(fraud > ts AND fraud <= ts + INTERVAL 720 HOUR, false) AS exposed
      FROM t LEFT JOIN f USING (cc_num) WHERE is_fraud = 0 AND merchant IS NOT NULL)
SELECT merchant, count(*) AS visits, count(DISTINCT cc_num) AS cards, count(*) FILTER (WHERE exposed) AS exposed_visits,
       count(DISTINCT cc_num) FILTER (WHERE exposed) AS exposed_cards,
       count(*) FILTER (WHERE exposed) / count(*) / (SELECT nullif(count(*) FILTER (WHERE exposed), 0) / count(*) FROM v) AS lift
FROM v GROUP BY merchant
"""


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds connected through cards and merchants as cases; the case of each fraud is written to a table."""
    table = CatalogTarget(spark, f"{scratch_database(spark, 'cases')}.fraud_cases")
    table.overwrite(investigation.with_fraud_case(load(spark, data_dir, "card_txns")))
    return investigation.case_summary(table.read())


FRAUD_CASES_SQL = """
WITH RECURSIVE f AS (SELECT row_id, any_value(cc_num) AS cc_num, max(merchant) AS merchant, any_value(amt) AS amt,
                            any_value(trans_date_trans_time) AS ts FROM card_txns WHERE is_fraud = 1 GROUP BY row_id),
link AS (SELECT DISTINCT a.cc_num AS a, b.cc_num AS b FROM f a JOIN f b ON a.cc_num = b.cc_num
         OR (a.merchant = b.merchant AND a.ts <= b.ts + INTERVAL 24 HOUR AND b.ts <= a.ts + INTERVAL 24 HOUR)),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
c AS (SELECT a AS cc_num, min(row_id) AS case_id FROM reach JOIN f ON f.cc_num = reach.b GROUP BY a)
SELECT case_id, count(*) AS transactions, count(DISTINCT cc_num) AS cards, count(DISTINCT merchant) AS merchants,
       sum(amt) AS amount, min(ts) AS first_time, max(ts) AS last_time
FROM f JOIN c USING (cc_num) GROUP BY case_id
"""


def _clean_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, copies once.

    Cleaning comes first: it turns texts into numbers, which Spark groups without sorting.
    """
    return loads.clean_transactions(load(spark, data_dir, "card_txns"), as_of=AS_OF).dropDuplicates(["id"])


def fraud_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far the model's features have moved away from the first 100 days."""
    rows = _clean_once(spark, data_dir).select(loads.EVENT_TIME, *model.FEATURES)
    return explore.feature_drift(materialize(rows, "features"), model.FEATURES, loads.EVENT_TIME)


FRAUD_FEATURE_DRIFT_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM ({CLEAN_TRANSACTIONS_SQL})),
u AS (SELECT date_trunc('month', trans_date_trans_time)::DATE AS month, feature, value,
             trans_date_trans_time < (SELECT min(trans_date_trans_time) FROM card_txns) + INTERVAL 100 DAY AS base
      FROM (SELECT trans_date_trans_time, unnest(['amt', 'zip', 'population', 'Age']) AS feature,
                   unnest([amt, zip, population, Age]::DOUBLE[]) AS value FROM c)),
o AS (SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS up_to, count(*) OVER (PARTITION BY feature) AS n
      FROM u WHERE base AND value IS NOT NULL),
cuts AS (SELECT feature, k, min(value) AS cut FROM o, range(1, 10) r(k) WHERE up_to * 10 >= k * n GROUP BY feature, k),
b AS (SELECT month, u.feature, base, CASE WHEN value IS NULL THEN 10 ELSE
             (SELECT count(*) FROM cuts WHERE cuts.feature = u.feature AND cut < value) END AS bin FROM u),
g AS (SELECT month, feature, count(*) AS total FROM b GROUP BY month, feature),
bt AS (SELECT feature, count(*) AS base_total FROM b WHERE base GROUP BY feature),
m AS (SELECT month, feature, bin, count(*) AS n FROM b GROUP BY month, feature, bin),
bb AS (SELECT feature, bin, count(*) AS n FROM b WHERE base GROUP BY feature, bin),
s AS (SELECT g.month, g.feature, total, greatest(coalesce(m.n, 0) / total, 0.0001) AS m, greatest(coalesce(bb.n, 0) / base_total, 0.0001) AS b
      FROM g JOIN bt USING (feature), range(11) r(k)
      LEFT JOIN m ON m.month = g.month AND m.feature = g.feature AND m.bin = k
      LEFT JOIN bb ON bb.feature = g.feature AND bb.bin = k)
SELECT month, feature, total AS rows, sum((m - b) * ln(m / b)) AS psi FROM s GROUP BY month, feature, total
"""


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the fraud model trained on all earlier transactions and tested on that month."""
    return model.monthly_backtest(_clean_once(spark, data_dir))
