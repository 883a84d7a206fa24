"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``; ``data_dir`` holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import (alignment, decontaminate, language, lines, pages, pieces, quality, simhash, toxicity,
                          wordmodel)
from cardwise.llm.columns import drawn, hash_part
from cardwise.session import materialize

#: Labelled texts that a classifier is fitted on, at most about.
LABELLED_TEXTS = 15_000
#: Labelled texts that every document is compared with, at most about.
NEIGHBOURS = 5_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> DataFrame:
    """About ``most`` labelled documents (all, if fewer), chosen by a hash of their id.

    The chosen labels are few and small, so they are sent to all tasks rather
    than shuffling the texts.
    """
    labels = labels.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    share = most / max(1, labels.count())
    chosen = labels.where(drawn(F.xxhash64("doc_id"), share))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return materialize(texts.repartition(4 * docs.sparkSession.sparkContext.defaultParallelism), "labelled")


def severity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SeverityModel:
    """Toxicity grades learned from the ``toxic`` labels: 0 harmless, 1 toxic, 2 severe."""
    sample = labelled_sample(docs, labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("grade")))
    telling = toxicity.telling_words(sample)
    return toxicity.fit_severity(toxicity.grade_by_density(sample, telling), telling)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected toxicity grade (0 harmless, 1 toxic, 2 severe)."""
    docs = _table(spark, data_dir, "documents")
    model = severity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_severity(docs.select("doc_id", "text"), model).drop("text")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = hash_part(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_contamination(docs, _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and the text they decode to."""
    vocabulary = pieces.read_vocabulary(pieces.default_model_path())
    docs = _table(spark, data_dir, "documents")
    ids = docs.select("doc_id", pieces.encode_pieces(spark, F.col("text"), vocabulary).alias("piece_ids"))
    return ids.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                      pieces.decode_pieces(spark, F.col("piece_ids"), vocabulary).alias("decoded"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's main text."""
    found = _table(spark, data_dir, "pages").select("page_id", "url", pages.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability; a seventh of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = hash_part(F.col("doc_id"), 7) == 2
    model, counts = wordmodel.fit_words(docs.where(~held_out).select("text"))
    return wordmodel.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model, counts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; the labels of a fifth of the documents are held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = hash_part(F.col("doc_id"), 5) == 0
    labels = _table(spark, data_dir, "labels").where("quality is not null").where(~held_out).select("doc_id", "quality")
    model = quality.fit_quality(labelled_sample(docs, labels, NEIGHBOURS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because many documents have them, and a digest of what is left."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "most_docs")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's byte-level tokens and SentencePiece tokens lie over each other."""
    vocabularies = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    index = alignment.index_links(_table(spark, data_dir, "documents"), *vocabularies)
    return alignment.document_alignment(index, alignment.pair_totals(index))
