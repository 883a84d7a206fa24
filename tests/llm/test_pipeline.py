"""Each stage of the corpus pipeline on odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwise.session import scratch_path

# Columns that carry the names of the stages' own figures.
CLASHES = (
    "score", "grade", "items", "severity", "p_toxic", "n_words", "n_hit", "contaminated", "lang_pred", "rejected",
    "document", "fingerprint", "component_id")


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of two languages, toxic ones among them, and the tables beside them."""
    rnd = random.Random(12)
    words = {"en": [f"{a}{b}" for a in ("the", "wor", "ing") for b in ("ther", "shi", "ght", "ow", "dle")],
             "xx": [f"{a}{b}" for a in ("zaj", "qvo", "kuu") for b in ("jaz", "vvi", "oqq", "azu", "kko")]}
    tell = lambda lang, n: " ".join(rnd.choices(words[lang], k=n))
    docs, labels = [], []
    for i in range(240):
        lang, toxic = ("en", "xx")[i % 2], i % 6 == 0
        docs.append((i, tell(lang, 60) + (" vile scum idiot" * 5 if toxic else ""), lang))
        labels.append((i, int(toxic)))
    item = " ".join(f"item{i} word" for i in range(20))
    long = tell("en", 60_000)
    docs += [(900, None, "en"), (901, "", None), (902, item, "en"), (903, long, "en"), (904, docs[1][1], "xx"), docs[5], docs[5]]
    folder = scratch_path(spark, "corpus")
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumns(
        {name: F.lit(f"own {name}") for name in CLASHES})
    df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").withColumn("quality", F.lit(1)).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def _kept(spark, corpus, stage):
    folder, docs = corpus
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[name] == f"own {name}" for r in rows for name in CLASHES)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0
    return sorted(r.doc_id for r in rows)


def test_toxic_documents_go(spark, corpus):
    kept = _kept(spark, corpus, "toxicity")
    assert not {i for i in range(240) if i % 6 == 0} & set(kept)
    assert {i for i in range(240) if i % 6} | {900, 901, 902, 903, 904} == set(kept) and kept.count(5) == 3


def test_texts_without_language_go(spark, corpus):
    kept = _kept(spark, corpus, "language")
    assert {900, 901}.isdisjoint(kept) and kept.count(5) == 3
    assert len(set(range(240)) - set(kept)) <= 5 and 903 in kept


def test_one_of_equal_documents_stays(spark, corpus):
    kept = _kept(spark, corpus, "near-duplicates")
    assert kept.count(5) == 1 and 904 not in kept and 1 in kept
    assert (900 in kept, 901 in kept) == (True, False)  # both texts have no words
    assert 903 in kept


def test_benchmark_items_go(spark, corpus):
    _, docs = corpus
    assert sorted(r.doc_id for r in docs.select("doc_id").collect() if r.doc_id != 902) == _kept(spark, corpus, "benchmark")


def test_all_stages_in_order(spark, corpus):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus[0]).collect()}
    assert {0, 900, 901, 902, 904}.isdisjoint(rows) and {1, 5, 903} <= set(rows)
    assert all(r.n_pieces == len(r.piece_ids) > 0 and r.score == "own score" for r in rows.values())
