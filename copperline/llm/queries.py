"""The text operators applied to whole tables of an archive folder.

Each function takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``pages``, and returns one row
per document, vector or page unless it says otherwise. Some of the labelled
documents are held out from learning, by a checksum of their id, so that the
results can be judged on them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.llm import (
    byte_bpe, decontamination, embeddings, language, packing, pii, ppm, ranked_search, simhash, token_files, toxicity,
)
from copperline.llm.graph import shared_table
from copperline.session import fresh_folder

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int, part: int) -> Column:
    """Whether the document is in the part kept from learning; those without
    an id are, too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of four-word shingles that
    differ in at most four bits."""
    found = simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language.language_column(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors grouped by a cosine similarity of at least 0.95."""
    return embeddings.near_vectors(table(spark, tables, "embeddings"), least=0.95)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each document and the benchmark item found in it."""
    found = decontamination.find_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc_id", "item_id", "share").distinct()


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids written to files in order of ``doc_id`` and read back: where
    each document starts, its number of ids and their checksum."""
    path = fresh_folder(spark, "tokens")
    token_files.write_tokens(
        table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, path)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of each text, learned from four fifths of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text", (~held_out(5, 1)).alias("trained"))
    found = ppm.score_documents(docs)
    return found.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of each document, and what they decode to, as
    digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = table(spark, tables, "documents").select(
        "doc_id", byte_bpe.round_trip_column("text", ranks).alias("found")).select("doc_id", "found.*")
    return both.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers and places of personal data in each document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = pii.find_spans(docs, pii.learn_patterns(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select(
        "doc_id", *[count(kind) for kind in pii.BASE_KINDS], F.sha2(listed("base"), 256).alias("base_sha256"),
        listed(F.concat("base", "learned")).alias("spans"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths
    of the labelled ones."""
    docs = table(spark, tables, "documents").select("doc_id", "text", held_out(5, 0).alias("held_out"))
    labels = table(spark, tables, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where("not held_out"), labels)
    found = docs.select("doc_id", "held_out", toxicity.toxicity_column(spark, model, "text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"), best=50)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 2048 tokens,
    with a checksum of each piece's ids."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = shared_table(
        packing.token_pieces(table(spark, tables, "documents"), ranks, 0, SEQUENCE_TOKENS), "pieces")
    return packing.pack(packing.with_checksum(pieces), SEQUENCE_TOKENS)
