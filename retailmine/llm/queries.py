"""The corpus operators applied to whole tables of a folder.

Each function takes a session and the folder with the tables, runs one operator with
its production parameters over every row, and returns a row for each document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmine.llm import bpe, decontamination, filter_audit, language, near_duplicates, personal_data, pieces, placement, quality, sequences, toxicity
from retailmine.llm.shared import key_filter, passes, prepare_session
from retailmine.sources import tables
from retailmine.sources.workspace import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, for a session that is ready for texts."""
    prepare_session(spark)
    return tables.read_table(spark, tables_dir, name)


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined_sha256(values: Column) -> Column:
    """Lower-case hex SHA-256 of an array's values joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        joined_sha256(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters on texts remove in each of their orders, by language, with the good and the toxic documents lost."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"), "toxic")
    docs = filter_audit.read_stream(spark, f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    keys = read_table(spark, tables_dir, "documents").count() // 64
    folder = new_work_dir(spark, "filter-audit")
    counts = filter_audit.count_failures(docs, filter_audit.failed_rules(F.col("text")), "E", folder, labels, keys)
    return filter_audit.report_orders(counts, "ABCDE")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids, digest of the ids and digest of the decoded text of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        coded = pieces.round_trip(docs, file.read())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the fixed rules and its group's spread keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    path = new_work_dir(spark, "text-statistics")
    quality.with_statistics(docs).drop("text").write.parquet(path)
    return quality.judge_documents(spark.read.parquet(path)).drop("lang", "source")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.covered_words(F.col("hits")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        joined_sha256(items).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def shard_placement(spark: SparkSession, tables_dir: str, n_shards: int = 256) -> DataFrame:
    """The shard of each document, with its length so that shard sizes can be summed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.length("text").cast("long").alias("n_chars"))
    return placement.place_documents(docs, [f"shard-{i:05d}" for i in range(n_shards)])


def remainder(divisor: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo `divisor`."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labels of four folds in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (remainder(5) == 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where((remainder(5) != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    learnt = docs.where(~F.col("held_out"))
    known = labels.where("toxic = 1").select("doc_id").distinct()
    toxic = learnt.where(passes(key_filter(known), F.col("doc_id"))).join(known, "doc_id", "left_semi")  # few other texts are shuffled
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(toxic, learnt, prior))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from two folds in three."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (remainder(3) == 1).alias("held_out"))
    tagger = language.learn_languages(docs.where(~F.col("held_out")))
    return language.predict_language(docs, tagger).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the one to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(docs, new_work_dir(spark, "near-duplicates"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the stored sequences, read back from the files."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        stored = sequences.write_sequences(docs, file.read(), 2, new_work_dir(spark, "token-sequences"))
    return sequences.read_documents(spark, stored).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of personal data and the spans found in each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, new_work_dir(spark, "personal-data"))
    kinds = F.lit(list(personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"]))

    def number_of(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id",
        *[number_of(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])],
        joined_sha256(listed(base)).alias("base_sha256"),
        F.array_join(listed(F.col("spans")), ",").alias("spans"),
    )
