"""The corpus jobs: (spark, tables_dir) -> DataFrame, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (exact_dedup, language_model, mixing, packing, personal_data, quality, secret_scan, simhash,
                           token_files, toxicity)
from tidewatch.llm.common import fold, table
from tidewatch.session import run_dir

SOURCE_WEIGHTS = [1, 2, 3]
SEQUENCE_WORDS = 2048
TOXIC_FROM = 0.7
LEAST_QUALITY = -0.5


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text of the corpus."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence holds each document; copies of a text never share one."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, SEQUENCE_WORDS, cluster=F.xxhash64(exact_dedup.squeezed(F.col("text"))))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document seems to hold a password, key or token."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"),
                        "spans", "n_random")


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document seems to hold an address, a number or another identifier of a person."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("known_spans", 256).alias("base_sha256"),
                        "spans", "n_other")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, and read back where each document starts and a checksum of its ids."""
    path = run_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, vocabulary, end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                            F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), width=3, radius=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a third of the documents is kept out of training to test the classifier."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    classifier = toxicity.train(docs.filter(~held_out), table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, classifier, TOXIC_FROM).select("doc_id", held_out.alias("held_out"), "score",
                                                                       "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on; texts labelled as good are the trusted ones."""
    docs = table(spark, tables_dir, "documents")
    trusted = table(spark, tables_dir, "labels").filter("quality = 1")
    judged = quality.judge_quality(docs, quality.likelihood_ratios(docs, trusted), LEAST_QUALITY)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a seventh of the documents is kept out of it."""
    docs = table(spark, tables_dir, "documents")
    part = fold(F.col("doc_id"), 7)
    scored = language_model.score_texts(docs, training=part != 2, tuning=part == 3)
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")
