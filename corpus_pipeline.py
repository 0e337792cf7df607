"""Preparation of a text corpus for training a language model, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  A
stage's result is written as Parquet and read again as the next one's
``docs``, so a stage that fails can be run again on its own.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import queries
from loadcurve.llm.decontamination import find_items
from loadcurve.llm.jaccard_join import similar_groups
from loadcurve.llm.personal_data import redacted
from loadcurve.llm.pieces import encode
from loadcurve.llm.toxicity import toxicity_score
from loadcurve.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    model = queries.toxicity_model(spark, tables_dir)
    return docs.where(~model.rejects(toxicity_score("text", model), F.col("lang")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    others = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, lang, source, ids, n_tokens)``: each text as piece ids with an end id."""
    ids = docs.select("doc_id", "lang", "source", encode("text", queries.piece_model(spark)).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table to piece ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
