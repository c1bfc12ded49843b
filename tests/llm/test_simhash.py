"""Test SimHash fingerprints, links and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyframe.llm import queries
from tallyframe.llm.components import connected_components
from tallyframe.llm.hamming import spanning_links
from tallyframe.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    store,
    read_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows, settings, table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def assert_groups_match_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in read_rows(data_dir)
    }
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
    return fingerprints, roots


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    assert_groups_match_reference(spark, sample_dir)


def test_handles_edge_case_texts_and_transitive_duplicates(spark, tmp_path):
    words = generate_text(1, 700).split()
    overlapping_texts = [" ".join(words[i : i + 600]) for i in range(0, 100, 2)]
    case_variants = ["One TWO\x0bthree", "one two three", "É a", "é a"]
    data_dir = store(
        tmp_path,
        documents(spark, [*overlapping_texts, *case_variants, *EDGE_CASE_TEXTS]),
    )
    fingerprints, roots = assert_groups_match_reference(spark, data_dir)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )


@pytest.mark.parametrize(
    "distance, segments, cell_rows",
    [(3, 2, 1024), (3, 2, 60), (3, 4, 100), (5, 2, 5000)],
)
def test_spanning_links_preserve_connectivity_in_skewed_buckets(
    spark, distance, segments, cell_rows
):
    rng = random.Random(distance)

    def flip_random_bits(centre, bits, num_flips):
        return centre ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = {
        flip_random_bits(centre, range(64), n)
        for centre in centres
        for n in (0, distance, distance + 1)
    }
    values |= {
        flip_random_bits(centres[0], range(20, 64, 2), rng.randint(1, 6))
        for _ in range(250)
    }
    values |= {
        flip_random_bits(centres[1], range(32), rng.randint(3, 7)) for _ in range(250)
    }
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    df = table(spark, "fingerprint bigint", fingerprints)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = collect_rows(spanning_links(df, distance, segments, cell_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_spanning_links_are_sparse_for_dense_cluster(spark):
    edges = collect_rows(spanning_links(spark.range(512).toDF("fingerprint")))
    assert set(reference_connected_components(range(512), edges).values()) == {0}
    assert (
        len(edges)
        < 10 * 512
        < len(find_near_duplicate_pairs(dict(enumerate(range(512))), 3)) / 5
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, leaf) for leaf in range(50, 400)]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(220)]
    roots = reference_connected_components(range(900), edges)
    result = connected_components(
        table(spark, "a int, b int", [*edges, *edges[:9], (1, None)])
    )
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )


def test_keeps_one_full_row_per_near_duplicate_group(spark, no_broadcast):
    text = generate_text(3, 3000)
    texts = [
        text,
        text.upper(),
        text + " more",
        "other",
        "other",
        "lone",
        None,
        *["hot"] * 30,
    ]
    ids = [7, None, 5, 2, 2, None, 9, *range(10, 40)]
    docs = with_clashing_columns(documents(spark, texts, ids))
    deduplicated = drop_near_duplicates(docs)
    rows = collect_rows(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated, [rows[i] for i in (2, 3, 5, 6, 7)])
    groups = near_duplicate_groups(docs).drop("fingerprint")
    assert_rows_equal(groups, list(zip(ids, [5, 5, 5, 2, 2, None, 9, *[10] * 30])))


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        near_duplicate_groups(empty_docs).count()
        == drop_near_duplicates(empty_docs).count()
        == 0
    )
