"""Prepare a corpus for training: keep documents in a known language, one of
each group of near-duplicates and none with benchmark items, replace personal
data, and encode the texts as token ids.

Each stage takes the documents that the one before kept, with all their
columns, and works on all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.llm import byte_bpe, decontamination, language, pii, simhash
from copperline.llm.graph import shared_table
from copperline.llm.queries import table, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letters, which have no language. Without
    labelled documents to learn from, those with letters stay too."""
    model = language.train(docs)
    found = language.language_column(spark, model, "text")["lang"]
    return docs.where(found != language.UNKNOWN) if model.languages else docs


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4, carry_rows=True)
    return found.where("first").select("document.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = decontamination.find_items(docs, table(spark, sf_dir, "benchmark"))
    found = shared_table(found.select("doc_id", "text_hash").distinct(), "contaminated").alias("found")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (
        F.xxhash64(F.col("docs.text")) == F.col("found.text_hash"))
    return docs.alias("docs").join(found, same, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return docs.withColumn("text", pii.redact(F.col("text"), pii.learn_patterns(docs)))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, token_ids``: the texts as byte-level token ids."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return docs.select("doc_id", "source", byte_bpe.encode_column("text", ranks).alias("token_ids"))


STAGES = [
    ("known_language", known_language),
    ("first_of_near_duplicates", first_of_near_duplicates),
    ("without_benchmark_items", without_benchmark_items),
    ("without_personal_data", without_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, sf_dir), name)
    return docs
