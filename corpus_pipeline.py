"""Prepares a corpus for language-model training: each stage takes what the one before it kept.

run(spark, folder) applies STAGES to the documents table of a folder and returns the packed
sequences. A stage is a function of (spark, docs, folder); all but the last return rows with
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.near_text import near_duplicates
from marketflow.llm.packing import VOCABULARY, pack
from marketflow.llm.personal_data import learn_spans, redact
from marketflow.llm.quality import quality, stored_quality
from marketflow.llm.toxicity import stored_toxicity, toxicity
from marketflow.session import materialize

MIN_QUALITY, MAX_TOXICITY = 0.5, 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return docs.where(quality(stored_quality(spark, folder)) >= MIN_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    return docs.where(toxicity(spark, stored_toxicity(spark, folder)) < MAX_TOXICITY)


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row, the least, of each repeated id.
    Documents without an id all stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return named.select("row.*").unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact(docs, learn_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_different),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
