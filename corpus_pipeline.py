"""Prepare a training corpus from stored documents: each stage works on what the one before it kept."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow.llm import disclosure, exact_dedup, language_id, packing, simhash
from essflow.session import run_folder
from essflow.sources.tables import read_table

# A text of so many characters refutes its label if another language is so probable.
TELLING_CHARS, CLEAR_SCORE = 50, 0.95


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, each with its language: that of its label or, where that is missing or doubtful, the predicted one.

    The labelled documents teach the predictions; if none is labelled, documents stay without a language. A label is doubtful if it is
    too rare to be learned, or if a text of some length is clearly in another language. Null texts and texts
    without letters go. Repeated rows and null ids are judged each by its own text. An empty table gives an empty result.
    """
    model = language_id.train(docs)
    found = language_id.identify(docs, model, carry={name: F.col(name) for name in docs.columns if name != "doc_id"})
    predicted = F.when(F.col("lang_pred") != language_id.UNDETERMINED, F.col("lang_pred"))
    refuted = (F.col("lang_pred") != F.col("lang")) & (F.col("score") >= CLEAR_SCORE) & (F.char_length("text") >= TELLING_CHARS)
    label = F.when(F.col("lang").isin(model.languages) & ~refuted, F.col("lang"))
    return found.filter(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce(label, predicted)).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for the case of A-Z: that with the greatest id.

    Null texts count as empty ones. A null id stays only if its group has no other, and rows that repeat an id and text stay once.
    An empty table gives an empty result.
    """
    return exact_dedup.without_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id.

    Null texts count as empty ones. A null id stays only if its group has no other, and of rows that share the least id one stays.
    An empty table gives an empty result.
    """
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and terms that disclose it masked; ``n_chars`` follows the text.

    Null texts stay null, with a null ``n_chars``. Repeated rows and null ids stay, each masked by its own text. An empty table
    gives an empty result.
    """
    return disclosure.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens, each of one language.

    Null and empty texts take the one token that ends a document. Repeated rows and null ids are packed each on their own. An empty
    table gives an empty result.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=2048, apart_col="lang")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("personal_data", personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the shared folder and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
