"""Prepares the `documents` table for training a language model, in five stages.

Each stage takes the documents that the one before kept and returns those it keeps, in the
same columns; the last one adds token ids. Every stage's result is written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.llm import bpe, decontamination, language, near_duplicates, personal_data
from retailmine.llm.queries import read_table, tokenizer_file
from retailmine.llm.shared import prepare_session
from retailmine.sources.workspace import new_work_dir


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language can be told, which fills an empty `lang`; those without text or letters go."""
    prepare_session(spark)
    tagger = language.learn_languages(docs)
    named = language.predict_language(docs, tagger, lang="_predicted", score="_score").where(F.col("_predicted") != language.UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", "_predicted")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, which share four fifths of their runs of words or more."""
    prepare_session(spark)
    groups = near_duplicates.group_near_duplicates(docs, new_work_dir(spark, "near-duplicates"), percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that share no run of ten words with a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), n_words="_n_words", hits="_hits")
    return found.where(F.size("_hits") == 0).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with marks in the place of personal data; `n_chars` follows the new text."""
    prepare_session(spark)
    clean = personal_data.redact_personal_data(docs, new_work_dir(spark, "personal-data"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds `token_ids`, and `exact`: whether they decode to the very text."""
    prepare_session(spark)
    coded = bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.withColumn("exact", F.col("decoded") == F.col("text").cast("binary")).drop("decoded")


STAGES = [
    ("language", recognised_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table below `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
