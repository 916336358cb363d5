"""Stored documents to training sequences: filter, deduplicate, pack.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Each
result is written to the shared folder and read back as the next stage's
documents, so a stage that fails can be run again from what came before it.

A filtering stage returns the rows that it keeps as they came, all columns
included, whatever their names. It handles every row for itself, repeated ones
too. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language_id, packing, queries, simhash
from ledgerlens.session import run_dir


def _with_row(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns of ``docs``, and each row as a whole out of reach of results of the same names."""
    return docs.select(*needed, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document_row"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged by what is known of their site.
    """
    model = queries.learn_document_quality(spark, docs, tables_dir)
    rows = _with_row(docs, "doc_id", "text", "source", "lang")
    return queries.score_document_quality(rows, model).filter("accepted").select("document_row.*")


def keep_clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is not clear, among them null texts and those without a letter."""
    found = language_id.predict_languages(_with_row(docs, "text"), language_id.learn_languages(docs))
    return found.filter("accepted").select("document_row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Null texts and those without words are near duplicates of each other.
    """
    return simhash.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences; a null text is an empty one."""
    return packing.pack_documents(docs, queries.vocabulary_path("word_bpe_49k.json"), queries.END_OF_PACKED_DOCUMENT)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_clear_language),
    ("near-duplicate removal", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
