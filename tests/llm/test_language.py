"""Test language identification on held-out documents and known language mixtures."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyframe.llm import queries
from tallyframe.llm.corpus import read_documents
from tallyframe.llm.language import (
    fit_language_model,
    filter_by_language,
    select_mixture,
    with_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_key,
    documents,
    generate_text,
    store,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, table


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    invalid_rows = [(None, "no label"), ("digits", "123"), ("none", None)]
    return fit_language_model(
        table(spark, "lang string, text string", rows + invalid_rows)
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = index_by_key(queries.document_languages(spark, sample_dir))
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert [
        doc_id for doc_id in labels if predictions[doc_id]["held_out"]
    ] == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())

    lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    relabelled = (
        read_documents(spark, sample_dir).withColumn("lang", lang).repartition(3)
    )
    assert (
        index_by_key(queries.document_languages(spark, store(tmp_path, relabelled)))
        == predictions
    )


def test_detects_languages_and_proportions_in_mixed_texts(spark, model):
    mixtures = [{"aa": 100}, {"bb": 70, "aa": 30}, {"cc": 50, "aa": 40, "bb": 10}]
    texts = [
        "\n".join(generate_text(9, n, lang) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    predictions = index_by_key(with_languages(documents(spark, texts), model))
    for doc_id, mixture in enumerate(mixtures):
        shares = {
            entry["lang"]: 100 * entry["share"]
            for entry in predictions[doc_id]["languages"]
        }
        assert list(shares) == list(mixture) and shares == pytest.approx(mixture, abs=1)


def test_selected_mixture_maximises_penalised_likelihood():
    likelihood = np.array(
        [[1.0] * 30 + [0.05] * 10, [0.05] * 30 + [1.0] * 10, [0.1] * 40], "f4"
    )
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(
        np.outer(grid, likelihood[0]) + np.outer(1 - grid, likelihood[1])
    ).sum(axis=1)
    break_even_penalty = (log_likelihoods.max() - log_likelihoods[-1]) / (
        1 + np.log(40)
    )
    bilingual_weights, _ = select_mixture(
        likelihood, np.array([40]), 0.99 * break_even_penalty
    )
    assert bilingual_weights.ravel() == pytest.approx(
        [grid[log_likelihoods.argmax()], 1 - grid[log_likelihoods.argmax()], 0],
        abs=1e-3,
    )
    monolingual_weights, _ = select_mixture(
        likelihood, np.array([40]), 1.01 * break_even_penalty
    )
    assert monolingual_weights.ravel().tolist() == [1, 0, 0]


def test_handles_edge_case_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    texts = [*EDGE_CASE_TEXTS, "ελληνικά γράμματα", "kami" * 50_000, "²Ⅷ_"]
    predictions = index_by_key(
        with_languages(with_clashing_columns(documents(spark, texts)), model)
    )
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id]["lang_pred"] in (
            model.languages if has_letter else ["und"]
        )
    assert [predictions[len(texts) - offset]["score"] for offset in (4, 3, 2, 1)] == [
        1,
        0,
        1,
        0,
    ]


def test_filter_keeps_full_rows_with_single_known_language(spark, model):
    bilingual_text = f"{generate_text(1)} {generate_text(1, language='bb')}"
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(2, language="cc"),
        bilingual_text,
        "ελληνικά",
        "42",
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None, None, *range(2, 7)])
    )
    filtered = filter_by_language(docs, model)
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered, docs.limit(3))
    assert_rows_equal(
        filter_by_language(docs, model, languages=["cc"]).select("doc_id"), [(2,)]
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, ["word", "1"])
    assert_rows_equal(
        with_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language(docs, empty_model).select("text"), [("word",)])
    assert with_languages(docs.limit(0), empty_model).collect() == []
