"""Test Poisson replication against the exact distribution and hand-computed rates."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyframe.llm import queries
from tallyframe.llm.mixing import repetition_rates, replicate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, table


def make_corpus(spark, **source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [(doc_id, "t", source) for doc_id, source in enumerate(sources)]
    return table(spark, "doc_id bigint, text string, source string", rows)


def make_rates(spark, *rows):
    return table(spark, "source string, rate double", rows)


def poisson_quantile(rate, probability):
    count, cdf = -1, 0.0
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_repetition_rates_match_hand_computed_values(spark):
    rows = [("a", 60), ("a", 21), ("b", 8), ("b", None), (None, 36)]
    docs = table(spark, "source string, n int", rows)
    expected_sqrt_rates = [
        ("a", 81, 1 / 2, 63 / 81),
        ("b", 9, 1 / 6, 21 / 9),
        (None, 36, 1 / 3, 42 / 36),
    ]
    assert_rows_equal(repetition_rates(docs, size="n"), expected_sqrt_rates)
    explicit_weight_rates = repetition_rates(
        docs, {"a": 1, None: 3, "absent": 4}, epochs=2
    )
    assert_rows_equal(
        explicit_weight_rates,
        [("a", 2, 0.25, 1.25), ("b", 2, 0.0, 0.0), (None, 1, 0.75, 7.5)],
    )
    with pytest.raises(ValueError, match="negative"):
        repetition_rates(docs, {"a": -1})


@pytest.mark.parametrize("rate", [0.02, 1.0, 7.5, 2000.0])
def test_copy_counts_match_poisson_inverse_cdf(spark, rate):
    docs = make_corpus(spark, a=40 if rate > 100 else 1000)
    draws = collect_rows(docs.select("doc_id", xxhash64(lit(0), "doc_id", "text")))
    expected = {
        doc_id: poisson_quantile(rate, draw % 2**64 / 2**64) for doc_id, draw in draws
    }
    result = replicate(docs, make_rates(spark, ("a", rate))).groupBy("doc_id").count()
    assert_rows_equal(
        result, [(doc_id, count) for doc_id, count in expected.items() if count]
    )


def test_skewed_sources_reach_target_proportions(spark, no_broadcast):
    docs = make_corpus(spark, hot=9000, small=900, tiny=100)
    weights = {"hot": 5, "small": 3, "tiny": 2}
    mixed = replicate(docs.repartition(6), repetition_rates(docs, weights))
    for source, count in collect_rows(mixed.groupBy("source").count()):
        assert count == pytest.approx(1000 * weights[source], abs=4 * math.sqrt(count))


def test_output_is_globally_shuffled_and_deterministic(spark):
    docs = make_corpus(spark, a=2000)
    rates = make_rates(spark, ("a", 2.0))
    mixed = replicate(docs, rates, annotate=True).collect()
    assert mixed == replicate(docs.repartition(7), rates, annotate=True).collect()
    assert mixed != replicate(docs, rates, annotate=True, seed=1).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 10
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)


def test_edge_case_rows_are_replicated_unchanged(spark):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, ids=[None, *range(1, len(EDGE_CASE_TEXTS))])
    )
    mixed = replicate(
        docs.union(docs), repetition_rates(docs, epochs=9, size="n_chars")
    )
    assert mixed.dtypes == docs.dtypes
    copy_counts = Counter(map(repr, collect_rows(mixed)))
    assert set(copy_counts) == set(map(repr, collect_rows(docs))) and all(
        n % 2 == 0 for n in copy_counts.values()
    )
    annotated = replicate(docs, repetition_rates(docs), annotate=True)
    assert sorted(annotated.columns) == sorted(docs.columns)
    assert replicate(docs.limit(0), repetition_rates(docs.limit(0))).count() == 0


def test_mixed_corpus_query_is_native_and_yields_about_one_epoch(spark, sample_dir):
    mixed = queries.mixed_corpus(spark, sample_dir)
    assert_native_plan(get_physical_plan(mixed))
    assert mixed.count() == pytest.approx(len(read_rows(sample_dir)), rel=0.15)
