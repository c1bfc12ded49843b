"""Hierarchical packing of documents into training sequences of several lengths.

Each document is assigned to the shortest context tier that fits it. Tiers are packed longest first,
with remaining capacity filled from shorter tiers. Sequences with the same tier and similar
attention cost are grouped into training steps to balance load across devices (Yao et al., 2025).

Each partition is packed independently, one bounded pool at a time. There is no shuffle, so the
copies that mixing spread across the corpus also stay separated.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyframe.columns import ColumnOrName
from tallyframe.llm.bpe import CHUNK_BYTES, BytePairEncoder
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.models import broadcast_model
from tallyframe.llm.ragged import iter_chunk_slices

TIERS = (512, 1024, 2048)
STEP_TOKENS = 16_384
PIECE_COLUMNS = """
    start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    tier bigint, step_id bigint, row_id bigint, token_ids binary"""


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`. Sorts by length, then by input position."""

    length: int
    row_id: int
    start: int
    key: object
    ids: np.ndarray


Window = list[Piece]
TrainingStep = tuple[int, list[Window]]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with `key` and `PIECE_COLUMNS`.

    A piece contains `length` of the document's `doc_tokens` tokens, beginning at `start`, encoded
    as little-endian 32-bit `token_ids`. It is placed at `offset` in sequence `sequence_id`. Each
    sequence has exactly `tier` tokens, except at most one per partition. Each step has
    `step_tokens` tokens, except the last step of each tier in a partition. IDs are unique but not
    consecutive, and are deterministic for identically partitioned input.

    `end_id` is appended to every document, so null or empty text yields only `end_id`. Each row is
    a separate document identified by `row_id`, even if its key is null or duplicated.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "tiers must be positive, and a step must hold the longest of them"
        )
    encoder_broadcast = broadcast_model(docs.sparkSession, BytePairEncoder(tokenizer))
    df = docs.select(monotonically_increasing_id(), key, to_valid_utf8(text))
    df = df.toDF("row_id", "key", "text")
    key_field = StructField(key, df.schema["key"].dataType)
    schema = StructType([key_field, *StructType.fromDDL(PIECE_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        # Row ID ranges are disjoint across partitions, so starting there keeps these IDs unique.
        sequence_ids, step_ids = (
            count(first_batch["row_id"][0].as_py()) for _ in range(2)
        )
        pools = _iter_piece_pools(
            chain([first_batch], batches), encoder_broadcast.value, end_id, tiers[-1]
        )
        for steps in plan_steps(pools, tiers, step_tokens):
            if pieces := list(_piece_rows(steps, sequence_ids, step_ids)):
                yield pa.record_batch(
                    list(map(list, zip(*pieces))), schema=arrow_schema
                )

    return df.mapInArrow(pack_partition, schema)


def training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Assemble pieces into one row per sequence.

    Returns `step_id`, `sequence_id`, `tier`, the piece `lengths` and `token_ids`. Token IDs are
    padded to the tier length. The piece lengths define the attention boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    pad_length = (col("tier") - col("tokens")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "step_id",
        "sequence_id",
        "tier",
        col("pieces.length").alias("lengths"),
        concat(token_ids, padding).alias("token_ids"),
    )


def plan_steps(
    pools: Iterable[list[Piece]], tiers: Sequence[int], step_tokens: int
) -> Iterator[list[TrainingStep]]:
    """Yield the training steps completed by each pool.

    Partial windows and steps carry over to the next pool and are flushed at the end.
    """
    pending: dict[int, list[Window]] = {tier: [] for tier in tiers}
    partial_window: Window = []
    for pool in pools:
        pieces, partial_window = partial_window + pool, []
        for tier, window in _pack_windows(pieces, tiers):
            if _count_tokens(window) == tier:
                pending[tier].append(window)
            else:
                partial_window = window
        steps = []
        for tier, windows in pending.items():
            num_ready = len(windows) - len(windows) % (step_tokens // tier)
            steps += _build_balanced_steps(tier, windows[:num_ready], step_tokens)
            del windows[:num_ready]
        yield _interleave_steps(steps)
    if partial_window:
        pending[_select_tier(_count_tokens(partial_window), tiers)].append(
            partial_window
        )
    yield [
        step
        for tier in tiers
        for step in _build_balanced_steps(tier, pending[tier], step_tokens)
    ]


def _iter_piece_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: BytePairEncoder,
    end_id: int,
    max_length: int,
) -> Iterator[list[Piece]]:
    """Tokenize one chunk at a time, splitting documents longer than `max_length` tokens."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            row_ids, keys, texts = batch[chunk].columns
            pool = []
            for row_id, key, ids in zip(
                row_ids.tolist(), keys.tolist(), encoder.encode(texts)
            ):
                ids = np.append(ids.values.to_numpy(), end_id).astype("<u4")
                for start in range(0, len(ids), max_length):
                    pool.append(
                        Piece(
                            min(max_length, len(ids) - start), row_id, start, key, ids
                        )
                    )
            yield pool


def _pack_windows(
    pieces: list[Piece], tiers: Sequence[int]
) -> Iterator[tuple[int, Window]]:
    """Assign pieces to tiers and pack longest tier first. Only the last window can be partial."""
    queues: dict[int, list[Piece]] = {tier: [] for tier in reversed(tiers)}
    for piece in sorted(pieces):
        queues[_select_tier(piece.length, tiers)].append(piece)

    for tier, tier_queue in queues.items():
        while tier_queue:
            window, remaining = [], tier
            for queue in queues.values():
                while num_fitting := bisect_right(
                    queue, remaining, key=lambda piece: piece.length
                ):
                    window.append(queue.pop(num_fitting - 1))
                    remaining -= window[-1].length
            # When no whole piece fits, split the longest one to fill the remaining capacity.
            if remaining and (
                source_queue := next(filter(None, queues.values()), None)
            ):
                piece = source_queue.pop()
                window.append(piece._replace(length=remaining))
                tail = piece._replace(
                    length=piece.length - remaining, start=piece.start + remaining
                )
                insort(queues[_select_tier(tail.length, tiers)], tail)
            yield tier, window


def _build_balanced_steps(
    tier: int, windows: list[Window], step_tokens: int
) -> list[TrainingStep]:
    """Group windows with similar attention cost (sum of squared piece lengths) into steps."""
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    batch_size = step_tokens // tier
    return [
        (tier, by_cost[start : start + batch_size])
        for start in range(0, len(by_cost), batch_size)
    ]


def _interleave_steps(steps: list[TrainingStep]) -> list[TrainingStep]:
    """Sort steps by their first document's input position to interleave tiers during training."""
    return sorted(steps, key=lambda step: step[1][0][0].row_id)


def _piece_rows(
    steps: list[TrainingStep], sequence_ids: Iterator[int], step_ids: Iterator[int]
):
    for (tier, windows), step_id in zip(steps, step_ids):
        for window, sequence_id in zip(windows, sequence_ids):
            offset = 0
            for length, row_id, start, key, ids in window:
                token_bytes = ids[start : start + length].tobytes()
                yield key, start, length, len(
                    ids
                ), sequence_id, offset, tier, step_id, row_id, token_bytes
                offset += length


def _select_tier(length: int, tiers: Sequence[int]) -> int:
    return tiers[bisect_left(tiers, length)]


def _count_tokens(window: Window) -> int:
    return sum(piece.length for piece in window)
