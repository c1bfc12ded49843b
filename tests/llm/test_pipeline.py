"""End-to-end pipeline tests on a corpus seeded with known cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyframe.llm import queries
from tallyframe.llm.packing import training_sequences
from tallyframe.plans.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    reference_token_ids,
    generate_text,
    store,
    with_clashing_columns,
)
from tests.support import simulate_map_output_loss, collect_rows


def test_each_stage_takes_effect_and_tokens_round_trip(spark, tmp_path):
    clean_texts = [generate_text(seed, 900) for seed in range(40)]
    injected_texts = {
        40: clean_texts[0],
        41: clean_texts[1].title(),
        42: "12 34",
        43: None,
    }
    docs = (
        documents(spark, clean_texts, lang="aa", source="large")
        .union(
            documents(
                spark,
                injected_texts.values(),
                injected_texts,
                lang="aa",
                source="large",
            )
        )
        .union(documents(spark, ["ελληνικά γράμματα"], [44]))
        .union(
            documents(
                spark, [generate_text(1, 300, "bb")], [45], lang="bb", source="small"
            )
        )
    )
    data_dir, id_counts = store(tmp_path, docs), {}
    texts = dict(collect_rows(docs.select("doc_id", "text")))
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, data_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )
    assert id_counts["language_id"] == Counter([*range(42), 45])
    assert id_counts["language_id"] - id_counts["exact_dedup"] == {0: 1}
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {41: 1}
    assert (
        set(id_counts["mix_sources"]) < set(id_counts["near_dedup"])
        and id_counts["mix_sources"][45] > 1
    )

    corpus_pipeline.main(["--data", data_dir, "--output", f"{tmp_path}/out"])
    sequences = index_by_key(
        spark.read.parquet(f"{tmp_path}/out/sequences"), "sequence_id"
    )
    unpacked_tokens = defaultdict(list)
    for piece in (
        spark.read.parquet(f"{tmp_path}/out/pieces").orderBy("start").collect()
    ):
        sequence_tokens = np.frombuffer(
            sequences[piece.sequence_id]["token_ids"], "<u4"
        )
        unpacked_tokens[piece.row_id, piece.doc_id] += sequence_tokens[piece.offset :][
            : piece.length
        ].tolist()
    assert Counter(doc_id for _, doc_id in unpacked_tokens) == id_counts["mix_sources"]
    expected_tokens = dict(zip(texts, reference_token_ids(texts.values())))
    assert all(
        tokens == [*expected_tokens[doc_id], 1]
        for (_, doc_id), tokens in unpacked_tokens.items()
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, apply):
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS, lang="aa", source="web")
    docs = with_clashing_columns(
        edge_case_docs.union(edge_case_docs).union(
            documents(spark, [None, "kami"], [None] * 2)
        )
    )
    result = stage(apply(spark, docs, ""))
    assert result.count() > 0
    assert name == "pack" or result.dtypes == docs.dtypes
    assert stage(apply(spark, stage(docs.limit(0)), "")).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.document_lengths, queries.document_languages, queries.secrets_report],
)
def test_queries_tolerate_invalid_utf8(spark, tmp_path, query):
    # A fake credential in text that deliberately contains an invalid UTF-8 byte.
    invalid_text = lit(b"caf\xe9 token=k8Zq2xPw").cast("string")
    docs = documents(spark, ["x"] * 3, lang="aa").withColumn("text", invalid_text)
    assert len(query(spark, store(tmp_path, docs)).collect()) == 3


def test_chained_stages_are_deterministic_after_shuffle_file_loss(spark):
    docs = stage(
        documents(
            spark, [generate_text(seed % 200) for seed in range(600)]
        ).repartition(6)
    )
    for stage_fn in (
        corpus_pipeline.exact_dedup,
        corpus_pipeline.mix_sources,
        corpus_pipeline.pack,
    ):
        docs = stage_fn(spark, docs, "")
    sequences = training_sequences(docs)
    original_rows = sorted(collect_rows(sequences))
    assert simulate_map_output_loss(spark) > 0
    assert original_rows and sorted(collect_rows(sequences)) == original_rows
