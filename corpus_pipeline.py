"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.llm import bpe
from movemerit.llm.decontamination import drop_contaminated
from movemerit.llm.frames import settle
from movemerit.llm.language import fit_languages, filter_by_language
from movemerit.llm.near_duplicates import drop_near_duplicates
from movemerit.llm.pieces import resolve_tokenizer_path
from movemerit.llm.queries import WORD_TOKENIZER
from movemerit.llm.secrets import fit_secrets, mask_secrets
from movemerit.llm.starter_findings import generate_starter_findings
from movemerit.operators.skew import repartition_if_small
from movemerit.sources.tables import Tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop documents in unknown languages."""
    return filter_by_language(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, Tables(spark, sf_dir).as_delivered("benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` from the masked text."""
    masked_df = mask_secrets(
        docs, fit_secrets(generate_starter_findings(spark)), "source"
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with a SHA-256 hash of the decoded text."""
    texts_df = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode(
        texts_df, resolve_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = repartition_if_small(
        Tables(spark, sf_dir).as_delivered("documents"), "doc_id"
    )
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
