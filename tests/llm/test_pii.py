"""Test the semi-CRF against brute-force enumeration, and PII spans against reference regexes.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.corpus import read_documents
from tallyframe.llm.pii import fit_entity_model, fit_to_corpus, with_personal_data
from tallyframe.llm.pii_examples import generate_synthetic_examples
from tallyframe.llm.semi_crf import Candidates, TrainingBatch, SemiCrf, expected_counts
from tallyframe.llm.spans import redact_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    arrow_texts,
    index_by_key,
    documents,
    generate_text,
    store,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_digits = [
        sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits(text)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_to_corpus(read_documents(spark, sample_dir))


def enumerate_span_labelings(spans, min_start=0):
    yield []
    for start, end in spans:
        for label in range(2) if start >= min_start else ():
            yield from (
                [(start, end, label), *rest]
                for rest in enumerate_span_labelings(spans, end)
            )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 4, 7))
        if rng.random() < 0.8
    ]
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    crf = SemiCrf(rng.normal(-0.5, 2, (len(spans), 2)), rng.normal(0, 1, (2, 2)))

    def get_transitions(path):
        return [(a[2], b[2]) for a, b in zip(path, path[1:]) if a[1] == b[0]]

    def score_path(path):
        emission_score = sum(
            crf.weights[spans.index((start, end)), label] for start, end, label in path
        )
        return emission_score + sum(
            crf.transitions[pair] for pair in get_transitions(path)
        )

    paths = list(enumerate_span_labelings(spans))
    assert crf.decode([candidates]) == max(paths, key=score_path)

    normaliser = sum(math.exp(score_path(path)) for path in paths)
    segment_counts = np.zeros((len(spans), 2))
    transition_counts = np.zeros((2, 2))
    for path in paths:
        for start, end, label in path:
            segment_counts[spans.index((start, end)), label] += (
                math.exp(score_path(path)) / normaliser
            )
        for pair in get_transitions(path):
            transition_counts[pair] += math.exp(score_path(path)) / normaliser
    result = expected_counts(crf, TrainingBatch(np.array([0, 6, 15]), candidates, []))
    np.testing.assert_allclose(
        np.vstack(result), np.vstack([segment_counts, transition_counts]), atol=1e-4
    )


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [
        *"@@..  -+_(é🙂\n٣",
        "a",
        "b.c",
        "1.2.",
        "0255",
        "256",
        "4111 1111",
        "11111111",
        "+44",
    ]
    rng = random.Random(7)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(4000)]
    texts += [row["text"] for row in read_rows(sample_dir)]
    texts += [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} a@b.c_d@e.f"]
    report = index_by_key(
        queries.personal_data_report(spark, store(tmp_path, documents(spark, texts)))
    )
    for doc_id, text in enumerate(texts):
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert (
            report[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in report[doc_id]["spans"].split(",")
            if span in expected_spans
        ] == expected_spans
        assert all(
            report[doc_id][f"n_{kind}"] == ",".join(expected_spans).count(kind)
            for kind in REFERENCE_PII_RULES
        )
        if doc_id >= 4000 and not re.search(r"@|\d{3}|\d\.\d+\.\d", text or ""):
            assert report[doc_id]["spans"] == ""
    assert all(
        any(row[f"n_{kind}"] for row in report.values()) for kind in REFERENCE_PII_RULES
    )


def test_held_out_precision_and_recall(model):
    examples = generate_synthetic_examples(
        [generate_text(seed, 12, "bb") for seed in range(99)], 1500, seed=1
    )
    predictions = model.find(arrow_texts([text for text, _ in examples]))
    true_positives = sum(
        len(set(spans) & set(gold_spans))
        for spans, (_, gold_spans) in zip(predictions, examples)
    )
    assert true_positives > 0.97 * sum(map(len, predictions))
    assert true_positives > 0.97 * sum(len(gold_spans) for _, gold_spans in examples)


def test_crf_detects_pii_missed_by_regexes_without_false_positives(spark, model):
    redactions = {
        "Ring (415) 555-0134 or mail jo [at] example [dot] org.": "Ring [PHONE] or mail [EMAIL].",
        "Dr. Ada Quill, born 04/12/1980, of 221 Maple Street": (
            "Dr. [NAME], born [BIRTH], of [ADDRESS]"
        ),
        "cards 4111111111111111 4111111111111111 expired": "cards [CARD] [CARD] expired",
        "🙂 SSN 000-12-3456\nhost 192.0.2.1": "🙂 SSN [SSN]\nhost [IP]",
    }
    non_pii_texts = [
        "We shipped version 2.14.3 on 2021-03-04, for $19.99, to 1,200,300 users.",
        "In 1999 order 4111111111111112 failed at 10:45; see pages 100-120.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    result = with_personal_data(documents(spark, [*redactions, *non_pii_texts]), model)
    expected = [*redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    assert_rows_equal(
        result.select("text", redact_spans("text", "personal_data")), expected
    )


def test_detects_entities_across_block_boundaries(model):
    (spans,) = model.find(arrow_texts(["call (415) 555-0134, " * 2000]))
    assert spans == [("phone", 21 * i + 5, 21 * i + 19) for i in range(2000)]


def test_learns_new_entity_type_from_labelled_examples():
    positives = [(f"badge B-{n} is out", [("badge", 6, 12)]) for n in range(1000, 1200)]
    negatives = [(f"room {n} is free", []) for n in range(1000, 1200)]
    badge_model = fit_entity_model(
        [example for pair in zip(positives, negatives) for example in pair]
    )
    assert badge_model.find(arrow_texts(["lost B-7777 in room 7777"])) == [
        [("badge", 5, 11)]
    ]


def test_handles_null_and_duplicate_keys_clashing_columns_and_empty_input(spark, model):
    texts = ["a@b.c", "a@b.c", "9" * 200_000, "x" * 200_000 + "@"]
    docs = with_clashing_columns(documents(spark, texts, ids=[None, None, 1, 2]))
    result = with_personal_data(docs, model).select("doc_id", "personal_data.kind")
    assert_rows_equal(result, [(None, ["email"]), (None, ["email"]), (1, []), (2, [])])
    empty_docs = docs.limit(0)
    assert (
        with_personal_data(empty_docs, fit_to_corpus(empty_docs, examples=50)).collect()
        == []
    )
