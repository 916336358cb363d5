"""The operators applied to the stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bottom_k, exact_copies, language_id, packing, pivot_search, prefix_bpe, simhash, site_quality,
                            suffix_tree, token_store, url_rules, vector_codes, word_runs)
from ledgerlens.llm.groups import join_groups
from ledgerlens.session import materialize, run_dir

# (host, path, verdict)
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))

END_OF_STORED_DOCUMENT = 0
END_OF_PACKED_DOCUMENT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def fold(key: Column, folds: int) -> Column:
    """A repeatable fold from 0 to ``folds`` - 1 by the checksum of an id written as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def suffix_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out."""
    return suffix_tree.score_texts(_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 7) != 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one fold in five is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.learn_languages(docs.filter(~held_out))
    return language_id.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def learn_document_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> site_quality.QualityModel:
    """Fit on the stored labels: good documents are of good quality and not toxic."""
    labels = _table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    return site_quality.learn_quality(docs, labels)


def score_document_quality(docs: DataFrame, model: site_quality.QualityModel) -> DataFrame:
    """Quality of documents, with their source as host and its language section as path."""
    return site_quality.score_quality(docs, model, F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its own evidence and that of its source."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_document_quality(spark, docs, tables_dir)
    evidence = site_quality.document_evidence(model, F.col("text")).alias("evidence")
    rows = materialize(docs.select("doc_id", "source", "lang", evidence), "quality-evidence")
    return site_quality.combine_with_sites(rows, F.col("source"), F.col("lang")).select("doc_id", "source", "lang", "evidence", "site", "quality", "accepted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules, "page_id", "url")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    encoded = prefix_bpe.encode_texts(_table(spark, tables_dir, "documents"), vocabulary)
    return prefix_bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(prefix_bpe.ids_text(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to a new store and read them back."""
    path = run_dir(spark, "token-store")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), path, vocabulary_path("byte_bpe_50k.json"),
                             END_OF_STORED_DOCUMENT)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = pivot_search.usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return pivot_search.nearest(vectors, vectors.filter("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path("word_bpe_49k.json"),
                                    END_OF_PACKED_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of every document and of an edited copy of it.

    The copy's last third is replaced by the beginning of the next document.
    """
    rows = bottom_k.with_next(_table(spark, tables_dir, "documents"), "doc_id", "text")
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    third = F.floor(F.length(text) / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(following, F.lit(1), third))
    rows = rows.select(F.col("id").alias("doc_id"), F.length(text).cast("bigint").alias("n_chars"), "sketch", "next_sketch",
                       edited.alias("edited"))
    rows = bottom_k.with_sketch(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_sketch")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", bottom_k.digest(F.col("sketch")).alias("fingerprint"),
        bottom_k.digest(F.col("edited_sketch")).alias("edited_fingerprint"),
        bottom_k.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        bottom_k.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, with the total error of its label and a digest of the codebooks."""
    vectors = vector_codes.integer_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    code = vector_codes.learn_code(vectors)
    if code is None:
        return spark.createDataFrame([], "vec_id BIGINT, code STRING, error BIGINT, label_error BIGINT, codebooks_sha256 STRING")
    entries = ",".join(str(x) for book in code.codebooks for x in book.ravel().tolist())
    rows = materialize(vector_codes.encode_vectors(vectors, code), "vector-codes")
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    digits = F.transform("code", lambda n: F.lpad(F.hex(n), 2, "0"))
    return join_groups(rows, labels, ["label"], "rows").select(
        F.col("id").alias("vec_id"), F.lower(F.array_join(digits, "")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each one with the same text."""
    found = exact_copies.find_copies(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all runs and of the text without them."""
    found = word_runs.with_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("-1000 * longest.length DIV longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
