"""Evaluation metrics of a binary fraud prediction, as small DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.relational import running_totals


def confusion_matrix(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``tp, fp, fn, tn``, in one row or one per group of ``by``.

    Rows with a NULL or a value outside {0, 1} count nowhere.
    """
    lab, pred = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall (tp / (tp + fn)) and F1 from confusion counts.

    A zero denominator gives NULL.
    """
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(F.lit(2.0) * precision * recall, precision + recall)
    return counts.select(precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def prediction_agreement(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows where label and prediction match or differ; NULLs count in neither."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    return df.agg(F.count_if(a == p).alias("matching"), F.count_if(a != p).alias("non_matching"))


def roc_auc(df: DataFrame, label: str, score: str, blocks: int = 1024, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve by the rank-sum rule, ties counting one half.

    ``auc``, ``positives`` and ``negatives``, in one row or one per group of
    ``by``; ``auc`` is NULL when a class is empty. Rows are first reduced to
    one per distinct score, and the negatives below each score are counted
    range by range, so no step sorts all scores in one task.
    """
    lab = F.col(label)
    per_score = (df.filter(lab.isin(0, 1) & F.col(score).isNotNull())
                 .groupBy(*by, F.col(score).cast("double").alias("_s"))
                 .agg(F.count_if(lab == 1).alias("_pos"), F.count_if(lab == 0).alias("_neg")))
    ranked = running_totals(per_score, "_s", "_neg", by, "_below", blocks)
    wins = F.col("_pos") * (F.col("_below") + F.lit(0.5) * F.col("_neg"))
    agg = ranked.groupBy(*by).agg(F.sum(wins).alias("_w"), F.sum("_pos").alias("positives"),
                                  F.sum("_neg").alias("negatives"))
    p = F.coalesce(F.col("positives"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("negatives"), F.lit(0)).cast("long")
    auc = F.when((p > 0) & (n > 0), F.col("_w") / (p.cast("double") * n.cast("double")))
    return agg.select(*by, auc.alias("auc"), p.alias("positives"), n.alias("negatives"))
