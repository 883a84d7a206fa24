"""Toxicity as an ordered severity grade.

A cumulative-link model: one weight per word or word stem, shared by all grades, and one
threshold per step from a grade to the next. P(grade > k) is the logistic of
the text's score minus threshold k. The words are those whose frequency
differs clearly between toxic and other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.columns import struct_array, text_function, with_fields
from cardwise.llm.decontaminate import words_of

FIELDS = ["severity", "grade", "p_toxic"]


@dataclass
class SeverityModel:
    words: dict[bytes, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: bytes | None) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        found = word_values(text, self.words)
        score = sum(self.weights[self.words[w]] * v for w, v in found.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -30, 30)))


def lowered_words(text: bytes | None) -> list[bytes]:
    return words_of(text.decode().lower().encode()) if text else []


def features_of(words: list[bytes]) -> set[bytes]:
    """The distinct words, and as ``stem*`` their first four and five bytes: forms of a word share these."""
    distinct = set(words)
    return distinct | {w[:n] + b"*" for n in (4, 5) for w in distinct if len(w) > n}


def word_values(text: bytes | None, wanted: dict[bytes, int]) -> dict[bytes, float]:
    """A value for each wanted word or stem of a text: 1, for words more the larger their share."""
    words = lowered_words(text)
    return {w: 1 + np.log1p(100 * words.count(w) / len(words)) for w in wanted.keys() & features_of(words)}


def _marked_features(df: DataFrame, text_column: str) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.slice(k, 64)
                sets = [list(features_of(lowered_words(t))) for t in part.column(0).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for s in sets for w in s], pa.binary()),
                     pa.array(np.repeat(np.asarray(part.column(1)), [len(s) for s in sets]), pa.int32())],
                    ["word", "toxic"])
    return df.select(F.col(text_column).cast("string"), (F.col("grade") > 0).cast("int")).mapInArrow(
        split, "word binary, toxic int")


def telling_words(labelled: DataFrame, text_column: str = "text", most: int = 2000, least_texts: int = 5,
                  ratio: float = 8.0, deviations: float = 5.0) -> list[bytes]:
    """Words and stems at least ``ratio`` times as frequent in toxic texts as in others, by their number of texts.

    The difference must also exceed chance by ``deviations`` standard
    deviations. At most the ``most`` clearest words are returned. Rows without
    a grade are ignored.
    """
    labelled = labelled.where(F.col("grade").isNotNull())
    toxic, texts = labelled.agg(F.coalesce(F.sum((F.col("grade") > 0).cast("int")), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < texts:
        return []
    share = toxic / texts
    counts = _marked_features(labelled, text_column).groupBy("word").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= least_texts)
    other = (F.col("texts") - F.col("toxic") + 0.5) / (texts - toxic)
    surplus = (F.col("toxic") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts"))
    rows = (counts.where(F.col("toxic") / toxic >= ratio * other).withColumn("surplus", surplus)
            .where(F.col("surplus") >= deviations).orderBy(F.desc("surplus"), "word").limit(most).collect())
    return [bytes(r["word"]) for r in rows]


def fit_severity(labelled: DataFrame, telling: list[bytes], text_column: str = "text", steps: int = 400) -> SeverityModel:
    """Fit weights of ``telling`` words on rows with an integer ``grade``, 0 for harmless.

    The caller bounds the number of rows: the fit itself runs on what is left
    of their texts, a few words each. Rows without a grade are ignored.
    Without toxic or without harmless rows every text is graded 0.
    """
    labelled = labelled.where(F.col("grade").isNotNull())
    words = {w: i for i, w in enumerate(telling)}
    grades = sorted(r[0] for r in labelled.select("grade").distinct().collect())
    if not words or len(grades) < 2:
        return SeverityModel({}, np.zeros(0), np.full(max(1, len(grades) - 1), 30.0))

    def found(texts):
        values = [word_values(t, words) for t in texts]
        return struct_array(words=pa.array([[words[w] for w in v] for v in values], pa.list_(pa.int32())),
                            values=pa.array([list(v.values()) for v in values], pa.list_(pa.float64())))
    sparse = text_function("words array<int>, values array<double>", lambda: found)
    rows = labelled.select("grade", sparse(F.col(text_column).cast("string")).alias("x")).select("grade", "x.*").collect()
    level = np.searchsorted(grades, [r["grade"] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r["words"]) for r in rows])
    column = np.array([w for r in rows for w in r["words"]], int)
    value = np.array([v for r in rows for v in r["values"]])
    weights, thresholds = _fit_cumulative(level, row, column, value, len(words), len(grades) - 1, steps)
    return SeverityModel(words, weights, thresholds)


def _fit_cumulative(level, row, column, value, n_words, n_steps, steps, penalty=1e-4, rate=0.1):
    """Gradient descent (Adam) on the likelihood of the ordered levels, with a small quadratic penalty."""
    shares = [np.clip(np.mean(level > k), 1e-3, 1 - 1e-3) for k in range(n_steps)]
    # Thresholds are the first one plus positive gaps, so they stay in order.
    start = -np.log(np.array(shares) / (1 - np.array(shares)))
    theta = np.concatenate((np.zeros(n_words), start[:1], np.log(np.maximum(np.diff(start), 1e-2))))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    n = len(level)
    for t in range(1, steps + 1):
        cuts = theta[n_words] + np.concatenate(([0.0], np.cumsum(np.exp(theta[n_words + 1:]))))
        score = np.bincount(row, theta[column] * value, n)
        above = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -30, 30)))
        edge = np.column_stack((np.ones(n), above, np.zeros(n)))
        likely = np.maximum(edge[np.arange(n), level] - edge[np.arange(n), level + 1], 1e-12)
        slope = edge * (1 - edge)
        upper, lower = slope[np.arange(n), level] / likely, slope[np.arange(n), level + 1] / likely
        by_score = lower - upper
        by_cut = np.array([np.sum(upper[level == k + 1]) - np.sum(lower[level == k]) for k in range(n_steps)]) / n
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate((np.bincount(column, by_score[row] * value, n_words) / n,
                                   later[:1], later[1:] * np.exp(theta[n_words + 1:])))
        gradient[:n_words] += penalty * theta[:n_words]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
    cuts = theta[n_words] + np.concatenate(([0.0], np.cumsum(np.exp(theta[n_words + 1:]))))
    return theta[:n_words], cuts


def score_severity(df: DataFrame, model: SeverityModel, text_column: str = "text") -> DataFrame:
    """``df`` plus ``severity`` (expected grade), ``grade`` (likeliest by majority) and ``p_toxic``.

    ``grade`` is the number of thresholds that the text is likelier above than
    below; ``p_toxic`` is P(grade > 0). NULL and empty texts are scored as
    texts without any telling word. Columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def work(texts):
            above = np.array([model.above(t) for t in texts]).reshape(len(texts), -1)
            return struct_array(severity=pa.array(above.sum(1)), grade=pa.array((above > 0.5).sum(1).astype(np.int32)),
                                p_toxic=pa.array(above[:, 0].copy()))
        return work
    scored = text_function("severity double, grade int, p_toxic double", make)
    return with_fields(df, scored(F.col(text_column).cast("string")), FIELDS)


def grade_by_density(labelled: DataFrame, telling: list[bytes], text_column: str = "text") -> DataFrame:
    """``labelled`` with its toxic texts (``grade`` over 0) graded 1 or 2.

    Grade 2 goes to texts of whose words a larger share is telling than in the
    middle one of the toxic texts that have any.
    """
    def share(texts):
        known: dict[bytes, bool] = {}
        shares = []
        for words in map(lowered_words, texts):
            known.update((w, not wanted.isdisjoint(features_of([w]))) for w in set(words) - known.keys())
            shares.append(sum(map(known.__getitem__, words)) / max(1, len(words)))
        return pa.array(shares, pa.float64())
    wanted = set(telling)
    text = F.when(F.col("grade") > 0, F.col(text_column).cast("string"))
    shares = labelled.withColumn("__share", text_function("double", lambda: share)(text))
    middle = shares.where("__share > 0").agg(F.percentile_approx("__share", 0.5)).first()[0]
    severe = F.coalesce(F.col("__share") > F.lit(middle), F.lit(False)).cast("int")
    return shares.withColumn("grade", F.when(F.col("grade") > 0, 1 + severe).otherwise(F.col("grade"))).drop("__share")
