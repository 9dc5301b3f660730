"""Predefined ``(spark, data_dir)`` queries that apply each operator to a whole corpus.

They return counts, flags and digests instead of texts and token ids, so results are cheap to
store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.llm import bpe
from movemerit.llm.chat import digest_chats, format_chats
from movemerit.llm.decontamination import flag_contamination
from movemerit.llm.frames import settle, text_or_empty
from movemerit.llm.language import fit_languages, identify_languages
from movemerit.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from movemerit.llm.pieces import resolve_tokenizer_path
from movemerit.llm.quality_classifier import fit_rules, score_quality
from movemerit.llm.quality_rules import evaluate_quality, build_language_references
from movemerit.llm.secrets import fit_secrets, scan_secrets
from movemerit.llm.starter_findings import generate_starter_findings
from movemerit.llm.substrings import remove_repeated_substrings
from movemerit.llm.token_files import read_tokens, write_tokens
from movemerit.operators.skew import repartition_if_small
from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate and secret counts, secret score and masked text digest."""
    docs = _read_documents(spark, data_dir, "source")
    scanned = scan_secrets(
        docs, fit_secrets(generate_starter_findings(spark)), "source"
    )
    digest = F.sha2(text_or_empty(), 256).alias("masked_sha256")
    return scanned.select("doc_id", "n_candidates", "n_secrets", "secret_score", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    benchmark = Tables(spark, data_dir).as_delivered("benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back each document's position and checksum."""
    path = create_scratch_dir(spark)
    write_tokens(
        _read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_tokens(spark, path, with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs.drop("lang"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation, parsed back from its materialized training text."""
    return digest_chats(settle(format_chats(turns)))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_substrings(_read_documents(spark, data_dir), k=35)
    normalized = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of near-duplicates linked by a similarity of at least 0.85."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(similarity=0.85)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and quality flags."""
    docs = _read_documents(spark, data_dir, "lang")
    return evaluate_quality(docs, build_language_references(docs)).drop("text", "lang")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    labels = Tables(spark, data_dir).as_delivered("labels").filter(~held_out)
    scored = score_quality(docs, fit_rules(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    docs = Tables(spark, data_dir).as_delivered("documents")
    return repartition_if_small(docs, "doc_id").select("doc_id", "text", *extra_columns)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
