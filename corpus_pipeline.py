"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; the last returns the token ids of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlab.llm import decontamination, exact_copies, language, near_copies, token_codec
from vectorlab.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; where ``lang`` is null, the predicted language takes its place.

    Texts without a letter are in no language and go. Where no language could be learned,
    since no document is labelled, texts stay with a null ``lang``.
    """
    judged = language.with_language(docs).where(language.has_letter("text"))
    lang = F.coalesce("lang", F.nullif(F.col("lang_pred"), F.lit("und")))
    return judged.withColumn("lang", lang).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.drop_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id, n_tokens, ids``."""
    return token_codec.encode_documents(docs, token_codec.rank_definition())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark questions", drop_benchmark_questions),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
