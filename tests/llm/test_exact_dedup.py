"""Test exact deduplication against reference SQL and hand-computed results."""

import pytest
from pyspark.sql.functions import col, length, lower, trim

from tallyframe.llm import queries
from tallyframe.llm.exact_dedup import drop_exact_duplicates, duplicate_groups, sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    with_clashing_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql,
    get_shuffle_row_counts,
)


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_rows_equal(result, run_sql(sample_dir, queries.EXACT_DUPLICATES_SQL))
    assert_native_plan(get_physical_plan(result))


@pytest.mark.parametrize("digest", [sha256, length, lambda text: length(text) * 0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, no_broadcast, digest):
    texts = ["ab", "ab", "Ab", "ab ", None, "", "é", "e\u0301", *["hot"] * 30]
    keep_ids = [1, 1, 2, 3, 5, 5, 6, 7, *[37] * 30]
    result = duplicate_groups(
        documents(spark, texts).repartition(5), digest=digest
    ).drop("digest")
    assert_rows_equal(
        result,
        [
            (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
            for doc_id, keep_id in enumerate(keep_ids)
        ],
    )


def test_handles_null_and_duplicate_keys(spark):
    docs = documents(spark, ["a", "a", "a", "b"], ids=[4, 4, None, None])
    expected = [
        (4, 4, 3, True),
        (4, 4, 3, True),
        (None, 4, 3, False),
        (None, None, 1, True),
    ]
    assert_rows_equal(
        duplicate_groups(with_clashing_columns(docs)).drop("digest"), expected
    )
    assert_rows_equal(
        drop_exact_duplicates(docs).select("doc_id", "text"), [(4, "a"), (None, "b")]
    )


def test_groups_by_normalised_text_expression(spark):
    result = duplicate_groups(documents(spark, ["Ab ", "ab"]), text=lower(trim("text")))
    assert_rows_equal(result.select("doc_id", "keep_id"), [(0, 1), (1, 1)])


def test_retained_rows_are_unchanged(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated,
        docs.filter(f"doc_id >= {len(EDGE_CASE_TEXTS)} AND text IS DISTINCT FROM ''"),
    )


def test_tie_breaking_is_independent_of_input_order(spark):
    a, b = (documents(spark, ["same"], source=source) for source in "ab")
    assert collect_rows(drop_exact_duplicates(a.union(b))) == collect_rows(
        drop_exact_duplicates(b.union(a))
    )


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        duplicate_groups(empty_docs).count()
        == drop_exact_duplicates(empty_docs).count()
        == 0
    )


def test_duplicates_are_partially_aggregated_before_each_shuffle(spark):
    text = (col("id") % 2).cast("string").alias("text")
    deduplicated = drop_exact_duplicates(
        spark.range(0, 100_000, 1, 12).select("id", text), "id"
    )
    assert_rows_equal(deduplicated, [(99_998, "0"), (99_999, "1")])
    final_shuffle_rows, salted_shuffle_rows = get_shuffle_row_counts(deduplicated)
    assert salted_shuffle_rows == 2 * 12 and final_shuffle_rows <= 2 * 3
