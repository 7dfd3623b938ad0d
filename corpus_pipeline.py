"""From raw documents to packed training sequences, in stages.

Each stage takes a session, the documents that the stage before it kept and the
folder of tables, and returns documents with the same columns; the last returns
the packed pieces.  `run` writes every stage's result before the next reads it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from retentionkit.llm import columns, decontamination, jaccard, language, packing, pseudonyms, queries

#: Stands in for PSEUDONYM_KEY and is never stored, so nobody can undo the pseudonyms made with it.
_PASSING_KEY = secrets.token_bytes(32)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    return language.in_known_language(docs, language.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, queries.table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal values.

    They are the same in every run with the same PSEUDONYM_KEY.  Without one they
    agree within this process only.
    """
    key = queries.pseudonym_key() if os.environ.get("PSEUDONYM_KEY") else _PASSING_KEY
    return pseudonyms.pseudonymize(docs, key)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = columns.written(stage(spark, docs, tables_dir), name)
    return docs
