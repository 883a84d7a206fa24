"""Fraud classifier: rebalancing, splitting, training and scoring.

The classifier is Spark ML's logistic regression inside a ``Pipeline``,
so fitting is distributed (gradients are tree-aggregated) and a fitted
model scores any DataFrame with the feature columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cardwise.functions.columns import key_hash
from cardwise.operators import metrics
from cardwise.session import materialize, scratch_path

FEATURES = ("amt", "zip", "population", "Age")
LABEL = "is_fraud"


def drop_incomplete(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with a NULL among ``cols`` left out (the assembler rejects them)."""
    return df.dropna(subset=list(cols))


def cap_majority_class(df: DataFrame, label: str = LABEL, key: str = "id",
                       cap: int = 10_000) -> DataFrame:
    """Every row labelled 1 plus the first ``cap`` rows labelled 0 by ``key``.

    Rows are counted individually, so a repeated row can take two places.
    Other labels and NULL drop out. The capped rows come from
    :func:`~cardwise.operators.relational.smallest_rows`, whose final merge
    stays bounded however many partitions the input has.
    """
    from cardwise.operators.relational import smallest_rows

    positives = df.filter(F.col(label) == 1)
    negatives = smallest_rows(df.filter(F.col(label) == 0), key, cap)
    return positives.unionByName(negatives)


def split_column(key: str, test_fraction: float = 0.2, seed: int = 42) -> F.Column:
    """``'train'`` or ``'test'`` from a seeded hash of ``key``.

    The assignment depends on the key and seed only: copies of a row land
    together, and partitioning or row order never change it.
    """
    bucket = F.pmod(key_hash(F.col(key), seed), F.lit(10_000))
    return F.when(bucket < int(round(test_fraction * 10_000)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.8, 0.2),
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sets, by seeded key hash."""
    test_fraction = weights[1] / (weights[0] + weights[1])
    marked = df.withColumn("_split", split_column(key, test_fraction, seed))
    train = marked.filter(F.col("_split") == "train").drop("_split")
    test = marked.filter(F.col("_split") == "test").drop("_split")
    return train, test


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                      out: str = "features") -> DataFrame:
    """Add a feature vector of ``cols``; a NULL feature is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def index_label(df: DataFrame, col: str, out: str = "label",
                order: str = "alphabetAsc") -> DataFrame:
    """Number the values of ``col`` from 0.0 in column ``out``.

    ``alphabetAsc`` numbers them in ascending order, ``frequencyDesc`` by
    their number of rows, most first, and equals in ascending order. NULL gets
    no number. Only the distinct values are put in order, in one task.
    """
    orders = {"alphabetAsc": [F.col("_value")], "frequencyDesc": [F.desc("_n"), F.col("_value")]}
    counts = df.groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).filter("_value IS NOT NULL")
    places = counts.select("_value", (F.row_number().over(Window.orderBy(*orders[order])) - 1).cast("double").alias(out))
    return df.join(places, df[col] == places["_value"], "left").drop("_value")


def classifier_pipeline(features: Sequence[str] = FEATURES, max_iter: int = 10,
                        categories: Sequence[str] = (), weight: str | None = None) -> Pipeline:
    """Feature assembly plus binary logistic regression: intercept, no
    penalty, standardized features, threshold 0.5.

    ``categories`` are whole numbers from 0 of which each gets a coefficient
    of its own; ``weight`` names a column of row weights. Without any feature
    or category, the rows bring their assembled column ``features``.
    """
    encoded = [f"{c}_is" for c in categories]
    encoder = [OneHotEncoder(inputCols=list(categories), outputCols=encoded, handleInvalid="keep")] if encoded else []
    inputs = [*features, *encoded]
    assembler = [VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")] if inputs else []
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=True, threshold=0.5, family="binomial")
    return Pipeline(stages=[*encoder, *assembler, lr.setWeightCol(weight) if weight else lr])


def train_classifier(train: DataFrame, features: Sequence[str] = FEATURES,
                     label: str = LABEL, max_iter: int = 10, categories: Sequence[str] = (),
                     weight: str | None = None) -> PipelineModel:
    """Fit the pipeline on rows with a 0/1 label (cast to the double ``label``)."""
    data = train.withColumn("label", F.col(label).cast("double"))
    return classifier_pipeline(features, max_iter, categories, weight).fit(data)


def equal_class_weights(df: DataFrame, label: str = LABEL, out: str = "weight",
                        counts: tuple[int, int] | None = None) -> DataFrame:
    """Row weights under which labels 0 and 1 weigh the same in total, and all rows as much as before.

    ``counts`` are the rows labelled 0 and 1; unless they are given, ``df`` is read to count them.
    """
    zeros, ones = counts or df.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    half = (ones + zeros) / 2
    share = lambda n: F.lit(half / max(n, 1))
    return df.withColumn(out, F.when(F.col(label) == 1, share(ones)).otherwise(share(zeros)))


def coefficients(spark: SparkSession, model: PipelineModel,
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per term (``intercept`` and each feature), original scale."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))]
    rows += [(name, float(v)) for name, v in zip(features, lr.coefficients.toArray())]
    schema = StructType([StructField("term", StringType(), False),
                         StructField("coefficient", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def fraud_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``probability`` (of class 1) and ``prediction`` (1.0 when
    the probability exceeds 0.5); the vector columns are dropped."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    keep = [F.col(f"`{c}`") for c in df.columns]
    return scored.select(*keep, prob.alias("_p")).select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(F.col("_p") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        F.col("_p").alias("probability"))


def probability_or_null(model: PipelineModel, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``df`` plus ``probability`` of fraud, NULL for rows with a NULL feature.

    It keeps every row, so it also serves streams, where nothing may get lost.
    """
    complete = F.lit(True)
    for name in features:
        complete = complete & F.col(name).isNotNull()
    marked = df.select("*", complete.alias("_complete"), *(F.col(c).alias(f"_was_{c}") for c in features))
    filled = marked.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in features})
    scored = fraud_probability(model, filled)
    return scored.select(*(F.col(f"_was_{c}").alias(c) if c in features else F.col(f"`{c}`") for c in df.columns),
                         F.when(F.col("_complete"), F.col("probability")).alias("probability"))


def score_table(model: PipelineModel, df: DataFrame, id_col: str = "id",
                label: str = LABEL) -> DataFrame:
    """``id``, label, ``is_fraud_predicted`` and fraud ``probability`` per row."""
    scored = fraud_probability(model, df)
    return scored.select(id_col, label, F.col("prediction").alias("is_fraud_predicted"),
                         "probability")


def score_records(model: PipelineModel, records: DataFrame,
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """Score unlabelled records; verdict FRAUDULENT when predicted 1.0."""
    scored = fraud_probability(model, records.select(*features))
    verdict = F.when(F.col("prediction") == 1.0, F.lit("FRAUDULENT")).otherwise(F.lit("LEGITIMATE"))
    return scored.select(*features, "prediction", verdict.alias("verdict"))


def flagged_rows(scored: DataFrame, prediction: str = "is_fraud_predicted",
                 n: int | None = None, order_by: Sequence[F.Column] | None = None) -> DataFrame:
    """Rows predicted as fraud, all columns; all of them unless ``n`` asks
    for the first ``n`` (by ``order_by`` when given)."""
    flagged = scored.filter(F.col(prediction) == 1.0)
    if n is None:
        return flagged
    return flagged.orderBy(*order_by).limit(n) if order_by else flagged.limit(n)


@dataclass
class FraudPipelineResult:
    """What :func:`fraud_pipeline` produced."""

    model: PipelineModel
    scored: DataFrame
    evaluation: DataFrame


def fraud_pipeline(spark: SparkSession, clean: DataFrame, features: Sequence[str] = FEATURES,
                   label: str = LABEL, key: str = "id", cap: int = 10_000, seed: int = 42,
                   max_iter: int = 10, test_fraction: float = 0.2) -> FraudPipelineResult:
    """Rebalance, split, fit, evaluate and score, end to end.

    Rows with a NULL feature are left out, the majority class is capped,
    and the rebalanced set is written once to the shared folder (it feeds
    the split, the fit, the evaluation and the scored table). The model is fitted on the training
    split; ``evaluation`` is one row of test-split figures (``test_rows``,
    confusion counts, precision, recall, F1 and ROC AUC of the fraud
    probability); ``scored`` holds every rebalanced row with its prediction.
    """
    prepared = materialize(cap_majority_class(drop_incomplete(clean, features), label, key, cap),
                           "fraud-prepared")
    train, test = train_test_split(prepared, key, (1 - test_fraction, test_fraction), seed)
    fitted = train_classifier(train, features, label, max_iter)
    scored_test = materialize(fraud_probability(fitted, test), "fraud-test-scores")
    counts = metrics.confusion_matrix(scored_test, label, "prediction")
    quality = metrics.classification_metrics(counts)
    auc = metrics.roc_auc(scored_test, label, "probability").select("auc")
    c = counts.first()
    q = quality.first()
    a = auc.first()
    schema = StructType([StructField(n, LongType()) for n in ("test_rows", "tp", "fp", "fn", "tn")]
                        + [StructField(n, DoubleType()) for n in ("precision", "recall", "f1", "auc")])
    evaluation = spark.createDataFrame(
        [(c.tp + c.fp + c.fn + c.tn, c.tp, c.fp, c.fn, c.tn, q.precision, q.recall, q.f1, a.auc)],
        schema)
    return FraudPipelineResult(fitted, score_table(fitted, prepared, key, label), evaluation)


def monthly_backtest(df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, ts: str = "trans_date_trans_time",
                     max_iter: int = 10, parallelism: int = 4) -> DataFrame:
    """How the classifier would have done: each month scored by a model of all earlier rows.

    One row per calendar month but the first, with the training and test rows
    and frauds, the confusion counts and the ROC AUC. Both classes weigh the
    same in each fit. Where the earlier rows lack a class there is no model,
    and these figures are NULL. Rows with a NULL feature, label or time are left out.

    The rows are stored by month, so a fit or a score reads no month it doesn't
    need. Their features are assembled once, before that, and not again in each
    of the passes of all fits. ``parallelism`` fits run at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "months")
    number = F.year(ts) * 12 + F.month(ts) - 1
    rows = drop_incomplete(df, [*features, label, ts]).select(label, *features, number.alias("_month"))
    # Months are brought together for few files, but large ones stay spread.
    rows = assemble_features(rows.hint("rebalance", "_month"), features).select(label, "features", "_month")
    rows.write.partitionBy("_month").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    found = (stored.groupBy("_month").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("frauds"),
                                          F.count_if(F.col(label) == 0).alias("others"))
             .orderBy("_month").collect())  # a row per calendar month
    months, models = [], {}  # of each month with a model, its training rows labelled 0 and 1
    train_rows = train_frauds = train_others = 0
    for month in found:
        if months or train_rows:
            months.append((dt.date(month["_month"] // 12, month["_month"] % 12 + 1, 1), month["_month"],
                           train_rows, train_frauds, month["rows"], month["frauds"]))
            if 0 < train_frauds < train_rows:
                models[month["_month"]] = train_others, train_frauds
        train_rows, train_frauds = train_rows + month["rows"], train_frauds + month["frauds"]
        train_others += month["others"]

    def score(month: int) -> DataFrame:
        train = equal_class_weights(stored.filter(F.col("_month") < month), label, counts=models[month])
        fitted = train_classifier(train, (), label, max_iter, weight="weight")
        return fraud_probability(fitted, stored.filter(F.col("_month") == month)).select(
            "_month", label, "prediction", "probability")

    with ThreadPool(parallelism) as pool:
        scores = [task.get() for task in [pool.apply_async(inheritable_thread_target(spark)(score), (m,)) for m in models]]
    schema = "month date, _month int, train_rows long, train_frauds long, test_rows long, test_frauds long"
    result = spark.createDataFrame(months, schema)
    if not scores:
        return result.drop("_month").selectExpr("*", *(f"CAST(NULL AS BIGINT) AS {c}" for c in ("tp", "fp", "fn", "tn")),
                                                "CAST(NULL AS DOUBLE) AS auc")
    scored = materialize(reduce(DataFrame.union, scores), "month-scores")
    counts = metrics.confusion_matrix(scored, label, "prediction", ["_month"])
    auc = metrics.roc_auc(scored, label, "probability", by=["_month"]).select("_month", "auc")
    return result.join(counts, "_month", "left").join(auc, "_month", "left").drop("_month")
