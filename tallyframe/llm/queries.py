"""Queries that run each operator on the full corpus in `data_dir` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    length,
    map_from_entries,
    octet_length,
    sha2,
    to_json,
)

from tallyframe.llm import pii, secret_scan
from tallyframe.llm.corpus import coalesce_empty, read_documents, read_pages
from tallyframe.llm.exact_dedup import duplicate_groups
from tallyframe.llm.language import fit_language_model, with_languages
from tallyframe.llm.main_text import main_text
from tallyframe.llm.mixing import repetition_rates, replicate
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.simhash import near_duplicate_groups
from tallyframe.llm.spans import count_of_kind, span_listing
from tallyframe.llm.token_counts import with_token_counts

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_manifest(
        pack_documents(read_documents(spark, data_dir), end_id=END_OF_DOCUMENT)
    )


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the layout of each packed piece and a checksum of its token IDs."""
    checksum = crc32("token_ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset", "tier", "step_id")
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_cols, *extra_cols
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its character count."""
    docs = read_documents(spark, data_dir)
    return replicate(docs, repetition_rates(docs, size="n_chars"), annotate=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document, treating each document as a repository owned by its source.

    Base rule matches are always reported; other candidates only if classified as live.
    """
    scanned = secret_scan.scan_secrets(
        read_documents(spark, data_dir), "doc_id", "source"
    )

    def is_base_kind(secret: Column) -> Column:
        return secret["kind"].isin(secret_scan.BASE_KINDS)

    def filter_by_verdict(verdict: str) -> Column:
        return F.filter("secrets", lambda secret: secret["verdict"] == verdict)

    reported_spans = F.filter(
        "secrets", lambda secret: is_base_kind(secret) | (secret["verdict"] == "live")
    )
    return scanned.select(
        "doc_id",
        *_span_summary(
            F.filter("secrets", is_base_kind), reported_spans, secret_scan.BASE_KINDS
        ),
        span_listing(filter_by_verdict("live")).alias("live_spans"),
        span_listing(filter_by_verdict("example")).alias("example_spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_pages(spark, data_dir).select(
        "page_id", "url", main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return with_token_counts(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(coalesce_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third marked `held_out` is excluded from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out.eqNullSafe(True)
    )
    predictions = with_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    mixture = to_json(map_from_entries("languages")).alias("mixture")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", mixture)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the one with identical text and the largest ID."""
    groups = duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    docs = read_documents(spark, data_dir)
    scanned = pii.with_personal_data(docs, pii.fit_to_corpus(docs))
    base_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return scanned.select(
        "doc_id", *_span_summary(base_spans, col("personal_data"), pii.BASE_KINDS)
    )


def _span_summary(
    base_spans: Column, reported_spans: Column, kinds: list[str]
) -> list[Column]:
    return [
        *(count_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(span_listing(base_spans), 256).alias("base_sha256"),
        span_listing(reported_spans).alias("spans"),
    ]
