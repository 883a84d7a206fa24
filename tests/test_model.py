"""Fraud model: rebalancing, splitting, fitting and scoring."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cardwise.operators import model


def test_cap_keeps_all_positives_and_first_negatives(spark):
    rows = [(i, i % 5 == 0 and 1 or 0) for i in range(20)] + [(3, 0), (7, None), (8, 2)]
    df = spark.createDataFrame(rows, "id long, is_fraud int").repartition(3)
    out = model.cap_majority_class(df, "is_fraud", "id", cap=4).collect()
    assert sorted(r.id for r in out if r.is_fraud == 1) == [0, 5, 10, 15]
    assert sorted(r.id for r in out if r.is_fraud == 0) == [1, 2, 3, 3]


def test_split_depends_on_key_only(spark):
    df = spark.range(100_000).withColumnRenamed("id", "row_id")
    a = df.withColumn("s", model.split_column("row_id", 0.2, 42))
    b = df.repartition(13).withColumn("t", model.split_column("row_id", 0.2, 42))
    assert a.join(b, "row_id").filter("s <> t").count() == 0
    share = a.filter("s = 'test'").count() / 100_000
    assert abs(share - 0.2) < 0.01
    train, test = model.train_test_split(df, "row_id", (0.8, 0.2), 42)
    assert train.join(test, "row_id").count() == 0 and train.count() + test.count() == 100_000


def _synthetic(spark, n=3000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        amt = rnd.uniform(1, 1000)
        zip_code = rnd.randint(10000, 99999)
        pop = rnd.randint(100, 1_000_000)
        age = rnd.randint(18, 90)
        margin = -6 + 0.01 * amt + 0.01 * (age - 50)
        label = 1 if rnd.random() < 1 / (1 + np.exp(-margin)) else 0
        rows.append((i, amt, zip_code, pop, age, label))
    return spark.createDataFrame(rows, "id long, amt double, zip int, population int, Age int, is_fraud int"), rows


def _newton(rows, iters=50):
    x = np.array([[1.0, r[1], r[2], r[3], r[4]] for r in rows])
    y = np.array([r[5] for r in rows], dtype=float)
    mu, sd = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0, ddof=1)
    z = np.column_stack([np.ones(len(x)), (x[:, 1:] - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (p - y))
    coef = w[1:] / sd
    return np.concatenate([[w[0] - coef @ mu], coef])


def test_converged_fit_matches_newton(spark):
    df, rows = _synthetic(spark)
    fitted = model.train_classifier(df, max_iter=100)
    got = {r.term: r.coefficient for r in model.coefficients(spark, fitted).collect()}
    expected = _newton(rows)
    for term, value in zip(["intercept", "amt", "zip", "population", "Age"], expected):
        assert abs(got[term] - value) <= 1e-3 * max(1.0, abs(value)), term


def test_scores_follow_the_threshold_law(spark):
    df, _ = _synthetic(spark, n=800)
    fitted = model.train_classifier(df, max_iter=10)
    scored = model.score_table(fitted, df)
    assert scored.columns == ["id", "is_fraud", "is_fraud_predicted", "probability"]
    assert scored.filter((F.col("is_fraud_predicted") == 1.0) != (F.col("probability") > 0.5)).count() == 0
    assert model.flagged_rows(scored).filter("probability <= 0.5").count() == 0
    records = spark.createDataFrame([(100.0, 84002, 50000, 25), (990.0, 84002, 50000, 80)],
                                    "amt double, zip int, population int, Age int")
    verdicts = [r.verdict for r in model.score_records(fitted, records).collect()]
    assert verdicts == ["LEGITIMATE", "FRAUDULENT"]


def test_fraud_job_laws(spark, data_root):
    from cardwise.plans.fraud import fraud_model_job, train_classifier

    row = fraud_model_job(spark, f"{data_root}/sf0.01").first()
    assert row.tp + row.fp + row.fn + row.tn == row.test_rows > 0
    assert row.auc > 0.5
    coef = {r.term: r.coefficient for r in train_classifier(spark, f"{data_root}/sf0.01").collect()}
    assert coef["amt"] > 0


def test_classes_of_equal_weight(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 9, "is_fraud int")
    sums = {r.is_fraud: r.w for r in model.equal_class_weights(df).groupBy("is_fraud").agg(F.sum("weight").alias("w")).collect()}
    assert all(abs(w - 6) < 1e-9 for w in sums.values())
    assert model.equal_class_weights(df.filter("is_fraud = 0")).count() == 9


def test_known_class_counts_need_no_pass_over_the_rows(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 9, "is_fraud int")
    assert sorted(model.equal_class_weights(df, counts=(9, 3)).collect()) == sorted(model.equal_class_weights(df).collect())
    unreadable = df.select(F.raise_error(F.lit("read")).cast("int").alias("is_fraud"))
    assert model.equal_class_weights(unreadable, counts=(9, 3)).columns == ["is_fraud", "weight"]


def test_weighted_classifier_with_categories(spark):
    # Frauds happen at hour 3 only; they are rare, so that only weights make them likelier than not.
    rows = [(i, float(i % 7), 3 if i % 20 < 2 else i % 24, int(i % 20 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, amt double, hour int, is_fraud int")
    fitted = model.train_classifier(model.equal_class_weights(df), ["amt"], categories=["hour"], weight="weight", max_iter=30)
    scored = model.fraud_probability(fitted, df)
    assert scored.filter("is_fraud = 1 AND prediction = 0").count() == 0
    assert scored.filter("hour <> 3 AND prediction = 1").count() == 0


def test_rows_without_a_feature_stay_without_probability(spark):
    df = spark.createDataFrame([(1, 5.0, 0), (2, 50.0, 1), (3, 7.0, 0), (4, 45.0, 0), (5, 6.0, 1)], "id long, amt double, is_fraud int")
    fitted = model.train_classifier(df, ["amt"])
    mixed = df.unionByName(spark.createDataFrame([(9, None, 1)], df.schema))
    got = {r.id: r for r in model.probability_or_null(fitted, mixed, ["amt"]).collect()}
    assert got[9].probability is None and got[9].amt is None
    want = {r.id: r.probability for r in model.fraud_probability(fitted, df).collect()}
    assert {i: got[i].probability for i in want} == want
