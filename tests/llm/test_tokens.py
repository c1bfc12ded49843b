"""Vectorized BPE matches the tokenizers library, and packing places each token exactly once."""

import json
import pickle
import random
import string
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tallyframe.llm import queries
from tallyframe.llm.bpe import BytePairEncoder
from tallyframe.llm.models import PickleByValue
from tallyframe.llm.packing import Piece, pack_documents, plan_steps, training_sequences
from tallyframe.llm.ragged import run_starts
from tallyframe.llm.token_counts import with_token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    arrow_texts,
    documents,
    reference_token_ids,
    store,
    read_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, settings

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aaeAtThs  \n\n\t\r\x0b\x0c\x1c\x85\xa0\u2003\u3000\u200b\ufeff'.,!<|>09²٣×ßẞİıſΣσàÉя語🙂\0",
    *(
        "\u0301",
        "\u0338",
        "\u1100\u1161",
        "'s",
        "'LL",
        "the",
        "ing",
        "aaaaaaa",
        ".....",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoder_matches_reference_on_random_edge_case_texts(name):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    texts += [*EDGE_CASE_TEXTS, "a" * 100_001, "".join(rng.choices("abcdefgh", k=5000))]
    actual = BytePairEncoder(tokenizer_path(name)).encode(arrow_texts(texts)).tolist()
    for text, ids, expected in zip(
        texts, actual, reference_token_ids(texts, name), strict=True
    ):
        assert ids == expected, repr(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoder_matches_reference_on_first_unicode_blocks(name):
    texts = [f"a{c}b {c}{c}  1{c}" for c in map(chr, range(0x3100))]
    encoder = BytePairEncoder(tokenizer_path(name))
    assert encoder.encode(arrow_texts(texts)).tolist() == reference_token_ids(
        texts, name
    )
    assert encoder.encode(arrow_texts(["", ""])).tolist() == [[], []]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_word_is_not_rescanned_for_each_merge_rank(name, monkeypatch):
    scan_sizes = []

    def run_starts_spy(group_ids):
        scan_sizes.append(len(group_ids))
        return run_starts(group_ids)

    monkeypatch.setattr("tallyframe.llm.bpe.run_starts", run_starts_spy)
    word = "".join(random.Random(5).choices(string.ascii_lowercase, k=300_000))
    actual = BytePairEncoder(tokenizer_path(name)).encode(arrow_texts([word])).tolist()
    assert actual == reference_token_ids([word], name)
    assert sum(scan_sizes) < 100 * len(word)


def test_broadcast_encoder_works_without_tallyframe_installed():
    script = """import pickle, sys, pyarrow
sys.modules["tallyframe"] = None
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(["Two words"])).tolist())"""
    pickled_encoder = pickle.dumps(PickleByValue(BytePairEncoder()))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_encoder
    )
    assert json.loads(stdout) == reference_token_ids(["Two words"])


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**definition, "normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder(str(tmp_path / "other.json"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, sample_dir, tmp_path):
    boundary_texts = ["a " * count for count in (511, 2047, 2048, 2049)]
    edge_case_df = documents(spark, [*EDGE_CASE_TEXTS, *boundary_texts]).coalesce(1)
    return sample_dir if request.param == "sample" else store(tmp_path, edge_case_df)


def test_document_lengths(spark, data_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in read_rows(data_dir)}
    counts = map(len, reference_token_ids(texts.values()))
    expected = [
        (k, len(text.encode()), n, n > 2048)
        for (k, text), n in zip(texts.items(), counts)
    ]
    assert_rows_equal(queries.document_lengths(spark, data_dir), expected)


def test_packing_places_each_token_once_and_fills_sequences(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir)}
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        pieces = queries.packed_pieces(spark, data_dir).collect()

    doc_lengths = Counter()
    seq_lengths = Counter()
    tiers = {}
    tiers_by_step = defaultdict(set)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start :][: piece.length].tobytes()
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id] and piece.length > 0
        seq_lengths[piece.sequence_id] += piece.length
        tiers[piece.sequence_id] = piece.tier
        tiers_by_step[piece.step_id].add(piece.tier)
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert all(seq_lengths[seq_id] <= tier <= 2048 for seq_id, tier in tiers.items())
    assert sum(seq_lengths[seq_id] < tier for seq_id, tier in tiers.items()) <= 1
    assert all(len(step_tiers) == 1 for step_tiers in tiers_by_step.values())


def plan_piece_lengths(pools, tiers, step_tokens):
    pieces = [
        [Piece(n, 1000 * pool_id + i, 0, None, None) for i, n in enumerate(pool)]
        for pool_id, pool in pools
    ]
    steps = [step for batch in plan_steps(pieces, tiers, step_tokens) for step in batch]
    return [
        (tier, [[piece.length for piece in seq] for seq in sequences])
        for tier, sequences in steps
    ]


def test_tier_assignment_matches_hand_computed_plan():
    steps = plan_piece_lengths([(0, [7, 6, 4, 3, 3, 1])], tiers=[4, 8], step_tokens=8)
    assert steps == [(8, [[7, 1]]), (8, [[6, 2]]), (4, [[3, 1], [2, 2]])]


def test_attention_cost_is_balanced_within_each_step():
    rng = random.Random(6)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 128) for _ in range(1000)]
    steps = plan_piece_lengths([(0, lengths)], tiers=[32, 128], step_tokens=512)
    costs = [[sum(n * n for n in seq) for seq in sequences] for _, sequences in steps]
    assert sum(map(sum, costs)) > 0.95 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )
    assert sum(sum(map(sum, sequences)) < 512 for _, sequences in steps) <= 2


def test_pieces_are_assembled_into_padded_sequences(spark):
    texts = ["a b c d e", "f", "g"]
    (a, b, c, d, e), (f,), (g,) = reference_token_ids(texts)
    docs = documents(spark, texts).coalesce(1)
    pieces = pack_documents(docs, end_id=1, tiers=[4, 8], step_tokens=8)
    actual = [
        (row.lengths, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in training_sequences(pieces, pad_id=300).collect()
    ]
    assert_rows_equal(
        actual, [([6, 2], [a, b, c, d, e, 1, g, 1]), ([2], [f, 1, 300, 300])]
    )


def test_handles_null_and_duplicate_keys_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b", "a b", None], ids=[3, 3, None])
    )
    assert_rows_equal(
        with_token_counts(docs).select("doc_id", "n_tokens"),
        [(3, 2), (3, 2), (None, 0)],
    )
    pieces = pack_documents(docs, end_id=1)
    assert "Exchange" not in get_physical_plan(pieces)
    assert_rows_equal(
        pieces.groupBy("row_id", "doc_id").sum("length").drop("row_id"),
        [(3, 3), (3, 3), (None, 1)],
    )
    empty_df = documents(spark, []).repartition(2)
    assert (
        pack_documents(empty_df, end_id=1).collect()
        == with_token_counts(empty_df).collect()
        == []
    )
