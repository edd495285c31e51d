"""The text operators over stored tables, each a function of a session and the tables' folder.

Each runs one operator over a whole table with production settings, and condenses its output (token ids, spans,
archives) to counts and digests by which runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from essflow.llm import (bpe, chat, disclosure, exact_dedup, filter_audit, language_id, lm_scoring, packing, quality_classifier, quality_rules, simhash,
                         warc, whitening)
from essflow.llm.common import ascii_lower, text_of
from essflow.sources.tables import read_table

BPE_RANKS = "byte_bpe_50k.tiktoken"


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(column: str, divisor: int):
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def byte_pair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count, digest of the ids, digest of the decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(_tokenizer_file(BPE_RANKS))
    return bpe.encode(read_table(spark, tables_dir, "documents"), vocabulary, decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data and of terms that disclose it, with counts of direct identifiers."""
    base = disclosure.KINDS[:4]
    found = disclosure.find_disclosures(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    direct = F.filter("spans", lambda s: s["kind"].isin(*base))
    counts = [F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(direct), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it is kept: not too short or repetitive, and more likely good than not."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & F.col("is_good")).alias("kept"), "quality")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document; groups link fingerprints at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer_file(BPE_RANKS), capacity=2048)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, normalise and index these, and report every record as read back."""
    pages = read_table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return warc.archive_pages(pages).select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            F.col("refers_to").cast(kind).alias("refers_to"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs, model, carry={"held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy stays of every document, how many there are, and the digest of its normalised text."""
    digest = F.sha2(ascii_lower(text_of("text")), 256)
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), carry={"text_sha256": digest})
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return lm_scoring.score_texts(read_table(spark, tables_dir, "documents"), held_out=_remainder("doc_id", 5) == 1)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective, turn by turn."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding, with exact distances from the mean and how well whitening succeeded."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters would remove from the documents of every language, in every order."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, learned from labels of four fifths of them."""
    return quality_classifier.classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                                               learn=_remainder("doc_id", 5) != 0)
