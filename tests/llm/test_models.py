"""Language, quality, toxicity and word models: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwise.llm import language, quality, toxicity, wordmodel

# Two invented languages and an invented insult, which only toxic texts have.
SYLLABLES = {"aa": "ka ki ku ta ti tu ma mi".split(), "bb": "schr ung eit ver zw ach lich".split()}
INSULT = "grumblefink"
ODD = [None, "", " \n", "123 !?", "x" * 200_000]


def _text(rnd, lang, words=30):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rnd():
    return random.Random(8)


def test_language_of_unseen_texts(spark, rnd):
    rows = [(lang, _text(rnd, lang, rnd.randint(1, 40))) for lang in SYLLABLES for _ in range(120)] + [(None, "ka ta"), ("aa", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"), clusters=3)
    assert sorted(Counter(model.languages).items()) == [("aa", 3), ("bb", 3)]
    tests = [(lang, _text(rnd, lang, 12), "mine") for lang in SYLLABLES for _ in range(50)]
    df = spark.createDataFrame(tests, "lang string, text string, score string")
    found = language.identify_language(df, model)
    assert found.columns == ["lang", "text", "score", "lang_pred", "rejected"]
    assert found.where("lang = lang_pred and score > 0 and score <= 1").count() == 100
    odd = language.identify_language(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in odd[:4]] == [("und", 0.0, True)] * 4
    assert odd[4].lang_pred in SYLLABLES
    empty = language.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert language.identify_language(df, empty).where("lang_pred = 'und' and rejected").count() == 100


def test_texts_in_no_known_language_are_rejected(spark, rnd):
    known = [(lang, _text(rnd, lang, rnd.randint(1, 80))) for lang in SYLLABLES for _ in range(300)]
    model = language.fit_languages(spark.createDataFrame(known, "lang string, text string"), clusters=3)
    tests = [("clean", _text(rnd, lang, words)) for lang in SYLLABLES for words in (1, 2, 5, 15, 60) for _ in range(20)]
    # Made up for the test: known letters in an order that no known language has.
    for words in (5, 15, 60):
        for text in (_text(rnd, "aa", words) for _ in range(20)):
            letters = iter(rnd.sample(text.replace(" ", ""), len(text.replace(" ", ""))))
            tests.append(("jumbled", "".join(c if c == " " else next(letters) for c in text)))
    found = language.identify_language(spark.createDataFrame(tests, "kind string, text string"), model)
    rejected = Counter(r.kind for r in found.where("rejected").collect())
    assert rejected["clean"] <= 2 and rejected["jumbled"] == 60


def test_quality_of_unseen_texts(spark, rnd):
    def sample(n):
        return [(good, t if good else " ".join(w + "##" for w in t.upper().split()))
                for good in (0, 1) for t in (_text(rnd, rnd.choice(list(SYLLABLES))) for _ in range(n))]
    model = quality.fit_quality(spark.createDataFrame(sample(80) + [(None, "x")], "quality int, text string"))
    df = spark.createDataFrame(sample(40), "quality int, text string")
    scored = df.withColumn("score", quality.quality_score(df, F.col("text"), model))
    assert scored.where("(score >= 0.5) = (quality = 1)").count() == 80
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    scores = [r[0] for r in odd.select(quality.quality_score(odd, F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    nothing = quality.fit_quality(df.limit(0))
    assert {r[0] for r in odd.select(quality.quality_score(odd, F.col("text"), nothing)).collect()} == {0.5}


def test_nearest_neighbours_vote_by_similarity():
    rows = np.random.default_rng(1).random((60, 20)).astype(np.float32)
    labels = (rows[:, 0] > 0.5).astype(np.float32)
    model = quality.latent_model(rows, labels, dimensions=10, nearest=7)
    places = (rows - model.centre) @ model.axes
    places /= np.linalg.norm(places, axis=1, keepdims=True)
    for row, score in zip(places, model.scores(rows)):
        near = sorted(((float(row @ other), y) for other, y in zip(places, labels)), reverse=True)[:7]
        weights = [np.exp(model.sharpness * (c - 1)) for c, _ in near]
        assert abs(score - sum(w * y for w, (_, y) in zip(weights, near)) / sum(weights)) < 1e-4


def test_toxicity_grades_of_unseen_texts(spark, rnd):
    def sample(n):
        rows = []
        for _ in range(n):
            words = _text(rnd, "aa").split()
            rows += [(0, " ".join(words)), (1, " ".join([*words, INSULT])), (1, " ".join([*words[:9], *[INSULT] * 6]))]
        return rows
    labelled = spark.createDataFrame(sample(60) + [(None, INSULT)], "grade int, text string")
    telling = toxicity.telling_words(labelled)
    assert INSULT.encode() in telling
    graded = toxicity.grade_by_density(labelled, telling)
    assert {r.grade for r in graded.collect()} == {None, 0, 1, 2}
    model = toxicity.fit_severity(graded, telling)
    df = spark.createDataFrame(sample(30), "toxic int, text string").withColumn("grade", F.lit("old"))
    found = toxicity.score_severity(df, model)
    assert found.where("(grade > 0) = (toxic = 1)").count() == 90
    mean = dict(found.groupBy("grade").agg(F.avg("severity")).collect())
    assert mean[0] < mean[1] < mean[2]
    odd = toxicity.score_severity(spark.createDataFrame([(t,) for t in ODD], "text string"), model).collect()
    assert {r.grade for r in odd} == {0}
    none = toxicity.fit_severity(labelled.limit(0), [])
    assert toxicity.score_severity(df, none).where("grade = 0 and severity < 0.01").count() == 90


def test_word_scores(spark, rnd, monkeypatch):
    monkeypatch.setattr(wordmodel, "FREQUENT", 5)  # most words then take the join
    train = [_text(rnd, rnd.choice(list(SYLLABLES))) for _ in range(300)] + [None, "", "KA ka"]
    tests = [(i, t) for i, t in enumerate([_text(rnd, "aa") for _ in range(20)] + ["never seen ka", "KA ka", "KA ka", *ODD])]
    model, counts = wordmodel.fit_words(spark.createDataFrame([(t,) for t in train], "text string").repartition(4))
    assert 0 < len(model.frequent) <= 5
    df = spark.createDataFrame(tests, "doc_id long, text string").withColumn("score", F.lit("old"))
    found = {r.doc_id: r for r in wordmodel.score_texts(df, model, counts).collect()}
    seen = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total = sum(seen.values())
    for i, text in tests:
        words = [*(text or "").lower().split(), None]
        base = sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert abs(row.base_score - base) < 1e-6 * max(1, -base)
    assert sum(found[i].score for i in range(20)) > sum(found[i].base_score for i in range(20))


def test_word_probabilities_add_up_to_one(spark, rnd):
    texts = spark.createDataFrame([(_text(rnd, "bb", 8),) for _ in range(40)], "text string")
    model, counts = wordmodel.fit_words(texts)
    words, classes, place = wordmodel.read_words([b"ung ach ver"])
    features, every = wordmodel.context_features(words, place), np.arange(wordmodel.CLASSES)
    odds = np.array([np.exp(wordmodel.class_odds(model.weights, np.repeat(f[:, None], len(every), 1), every)) for f in features.T])
    sizes = 10 ** model.class_sizes
    shares = np.full(wordmodel.CLASSES, 1.0)
    for row in counts.collect():
        shares[row["class"]] += row["n"] + 1
    assert np.allclose(shares / sizes, 1) and np.allclose(odds.sum(1), 1, atol=1e-4)


def test_word_order_counts_among_words_of_one_ending(spark, rnd):
    words = [f"{first}{second}en" for first in "bdfgkl" for second in "aeo"]
    in_order = lambda start, step: " ".join(words[(start + step * k) % len(words)] for k in range(30))
    train = [(in_order(rnd.randrange(len(words)), 1),) for _ in range(2000)]
    model, counts = wordmodel.fit_words(spark.createDataFrame(train, "text string").repartition(2))
    df = spark.createDataFrame([(step, in_order(k, step)) for k in range(len(words)) for step in (1, -1)], "step int, text string")
    mean = dict(wordmodel.score_texts(df, model, counts).groupBy("step").agg(F.avg("score")).collect())
    assert mean[1] > mean[-1] + 10


def test_language_made_of_copies_is_learned(spark, rnd):
    # One language has a single text, made up for the test, with very many copies.
    copied = "zzaq vvoq kkuz jjix qquv zzaq wwoj kkuz xxuq"
    df = (spark.range(10_000).select(F.lit(copied).alias("text"), F.lit("copies").alias("lang"))
          .unionByName(spark.range(2000).select(F.concat_ws(" ", *(F.element_at(F.array(*map(F.lit, (
              "the", "ship", "and", "night", "other", "thing", "with", "where"))), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(8)) + 1).cast("int"))
              for k in range(30))).alias("text"), F.lit("en").alias("lang"))))
    model = language.fit_languages(df, texts_per_language=200)
    assert set(model.languages) == {"copies", "en"}
    assert language.identify_language(df.where("lang = 'copies'").limit(1), model).first().lang_pred == "copies"
