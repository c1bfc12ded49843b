"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last return rows of `docs` and preserve its columns, regardless of their names.
Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.corpus import read_documents
from tallyframe.llm.exact_dedup import drop_exact_duplicates
from tallyframe.llm.language import fit_language_model, filter_by_language
from tallyframe.llm.mixing import repetition_rates, replicate
from tallyframe.llm.packing import pack_documents, training_sequences
from tallyframe.llm.queries import END_OF_DOCUMENT, piece_manifest
from tallyframe.llm.simhash import drop_near_duplicates
from tallyframe.plans.staging import stage
from tallyframe.session import build_session
from tallyframe.sources.output import Output


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents where at least 65% of the words belong to a single labelled language.

    Unlabelled documents can also pass. Text with no letters is dropped; duplicate rows are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its character count.

    Replicated documents keep their id. Documents with no source are treated as a separate source.
    """
    return replicate(docs, repetition_rates(docs, size="n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed sequence pieces with their token ids; `row_id` distinguishes copies."""
    return piece_manifest(
        pack_documents(docs, end_id=END_OF_DOCUMENT), "row_id", "token_ids"
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, and publish the `sequences` with the `pieces` that they are made of."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="location to publish to")
    args = parser.parse_args(arguments)
    spark = build_session()
    pieces = run(spark, args.data)
    with Output(spark, args.output).run() as publication:
        publication.write("sequences", training_sequences(pieces))
        publication.write("pieces", pieces.drop("token_ids"))


if __name__ == "__main__":
    main()
