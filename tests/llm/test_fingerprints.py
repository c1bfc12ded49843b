"""Test that signature collision rates match the generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.fingerprints import (
    NUM_SAMPLES,
    signature_similarity,
    signature_to_hex,
    weighted_signatures,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    index_by_key,
    documents,
    with_clashing_columns,
)
from tests.support import evaluate_expression, get_physical_plan, collect_rows, table

PAIRS = 300
# Term frequencies for pairs of texts over a shared vocabulary.
BAGS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [2]),
    ([3], [40]),
    ([9, 1, 2], [1, 9, 2]),
    ([50, 1, 1, 1, 1], [50, 0, 0, 0, 0]),
    ([2, 0], [0, 2]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (
            case,
            pair,
            side,
            "".join(f"w{pair}x{word} " * n for word, n in enumerate(counts)),
        )
        for case, bags in enumerate(BAGS)
        for pair in range(PAIRS)
        for side, counts in enumerate(bags)
    ]
    docs = table(spark, "case int, pair int, side int, text string", rows)
    signatures = weighted_signatures(docs, ["case", "pair", "side"])
    similarities = signatures.groupBy("case", "pair").agg(
        signature_similarity(F.min("signature"), F.max("signature"))
    )
    collision_rates = Counter()
    for case, _, similarity in collect_rows(similarities):
        collision_rates[case] += similarity / PAIRS
    for case, (a, b) in enumerate(BAGS):
        jaccard = sum(map(min, a, b)) / sum(map(max, a, b))
        std_error = math.sqrt(jaccard * (1 - jaccard) / (PAIRS * NUM_SAMPLES))
        assert collision_rates[case] == pytest.approx(jaccard, abs=4 * std_error), (
            a,
            b,
        )


def test_signature_depends_only_on_bag_of_words_and_seed(spark):
    texts = ["a b b c", "C\tB\n a b ", "a b c"]
    result = index_by_key(weighted_signatures(documents(spark, texts).repartition(3)))
    assert result[0]["signature"] == result[1]["signature"] != result[2]["signature"]
    assert (
        index_by_key(weighted_signatures(documents(spark, texts), seed=1))[0]
        != result[0]
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [*EDGE_CASE_TEXTS, long_text + " end" * 70_000]
    result = index_by_key(
        weighted_signatures(with_clashing_columns(documents(spark, texts)))
    )
    signatures = [tuple(result[doc_id]["signature"]) for doc_id in range(len(texts))]
    assert {len(signature) for signature in signatures} == {NUM_SAMPLES}
    assert len(set(signatures[:3])) == 1 and len(set(signatures)) == len(texts) - 2

    duplicate_key_docs = documents(
        spark, ["a", "a", "b", "a"], ids=[None, None, None, 1]
    )
    signature_rows = collect_rows(weighted_signatures(duplicate_key_docs, samples=3))
    assert (
        len(signature_rows) == 3
        and len({tuple(signature) for _, signature in signature_rows}) == 2
    )
    assert weighted_signatures(documents(spark, []), samples=3).count() == 0


def test_plan_is_native_with_single_shuffle(spark):
    plan = get_physical_plan(
        weighted_signatures(documents(spark, ["a", "b"]), samples=2)
    )
    assert_native_plan(plan)
    assert plan.count("Exchange") == 1


def test_signature_to_hex(spark):
    assert evaluate_expression(
        spark, "s array<int>", [[1, -1]], signature_to_hex("s")
    ) == ["00000001ffffffff"]
