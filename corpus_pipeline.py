"""From raw documents to training tokens, one stage after the other.

    toxicity -> language -> near-duplicates -> benchmark passages -> pieces

Each stage takes the documents that the stage before it kept. All but the
last return the columns of ``documents`` as they were, whatever their names;
the last returns encoded texts.

Every row is judged by its own text, so that repeated rows fare alike, until
the near-duplicates stage leaves one of them. Long texts are read whole. NULL
and empty texts aren't toxic, but have no language and so go at the second
stage. An empty table gives an empty one at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import decontaminate, language, pieces, simhash, toxicity
from cardwise.llm.queries import severity_model
from cardwise.session import scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrapped(docs: DataFrame) -> DataFrame:
    """Whole rows in one column beside their text, safe from the columns that an operator adds."""
    return docs.select(F.struct("*").alias("document"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likelier toxic than harmless; a NULL text is harmless."""
    model = severity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_severity(_wrapped(docs), model).where("grade = 0").select("document.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble a language of the corpus; texts without letters resemble none."""
    model = language.fit_languages(docs)
    return language.identify_language(_wrapped(docs), model).where("not rejected").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of the smallest id. Texts without words are one group."""
    return simhash.keep_one_per_group(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items; a NULL text repeats none."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.mark_contamination(_wrapped(docs), items).where("not contaminated").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``piece_ids`` and ``n_pieces`` in place of their texts and of columns of these names."""
    vocabulary = pieces.read_vocabulary(pieces.default_model_path())
    ids = docs.withColumn("piece_ids", pieces.encode_pieces(spark, F.col("text"), vocabulary))
    return ids.drop("text").withColumn("n_pieces", F.size("piece_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{scratch_path(spark, f'corpus-{name}')}/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
