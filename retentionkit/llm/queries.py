"""The operators over the tables of a folder, with production parameters.

Each function takes a session and the folder that holds `documents.parquet`
and its companions, and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentionkit.llm import (
    alignment,
    decontamination,
    fingerprints,
    jaccard,
    language,
    near_copies,
    packing,
    pseudonyms,
    quality,
    sequences,
    sharding,
)
from retentionkit.llm import token_counts as counting
from retentionkit.sources.workspace import location_key, shared_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY.  There is no other, since whoever knows the key can undo the pseudonyms."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise RuntimeError("PSEUDONYM_KEY is not set; set it to a secret of your own before replacing personal data")
    return key.encode()


def tokenizer(file: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return counting.token_counts(table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed whole into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes; the slot map is kept for the next run on the folder."""
    slot_maps = shared_path(spark, "slot_maps", location_key(tables_dir))
    return sharding.shard_documents(table(spark, tables_dir, "documents"), map_folder=slot_maps)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    return fingerprints.fingerprint_documents(table(spark, tables_dir, "documents"))


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced, and how many those were."""
    docs = table(spark, tables_dir, "documents")
    return pseudonyms.pseudonymize(docs.select("doc_id", "text"), pseudonym_key(), count_as="n_replaced")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in packed matrices of token ids, 2048 wide."""
    docs = table(spark, tables_dir, "documents")
    return sequences.packed_sequences(docs, tokenizer("byte_bpe_50k.json"), end_id=50256)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group it links to: nine tenths of the three-word shingles in common."""
    return jaccard.jaccard_components(table(spark, tables_dir, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.train(docs, table(spark, tables_dir, "labels")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers: where they meet, and how usual their links are."""
    docs = table(spark, tables_dir, "documents")
    aligned = alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies: four fifths of the two-word shingles in common."""
    return near_copies.near_copies(table(spark, tables_dir, "documents"), words=2, percent=80)
