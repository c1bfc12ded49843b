"""Match 64-bit fingerprints within a Hamming distance using multi-index hashing.

Fingerprints that differ in at most d bits differ in at most d // m bits in one of m segments
(Norouzi et al., CVPR 2012). Each fingerprint is therefore indexed in one table per segment, and
probes the buckets in a small Hamming ball around its own. Candidate pairs are verified on all bits.

A bucket is keyed by a `mask` and the `value` of the masked bits. Oversized buckets are split
recursively on their unmasked bits using the same pigeonhole argument, which avoids skewed tasks
without losing any matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    map_from_arrays,
)

from tallyframe.columns import record
from tallyframe.llm.ragged import run_starts
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.sizing import shuffle_partitions
from tallyframe.plans.staging import stage

BITS = 64
MAX_BUCKET_ROWS = 1024
_BUCKET_KEYS = ["mask", "value"]


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all `fingerprint` values at most `max_distance` apart.

    Fingerprints must be distinct. Each task emits its verified matches as a spanning forest, so
    even a dense bucket produces fewer edges than it has rows. `max_bucket_rows` affects only load
    balancing.
    """
    if not (1 <= segments <= BITS and 0 <= max_distance < BITS):
        raise ValueError(
            f"segments must be 1 to {BITS}, and max_distance 0 to {BITS - 1}"
        )
    segment_probes = [
        record(
            mask=_long_literal(mask),
            flips=_long_array_literal(_hamming_ball(mask, max_distance // segments)),
        )
        for mask in _split(2**BITS - 1, segments)
    ]
    # Repartition first: fingerprints are so small that a file split holds too many to explode.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    probes = repartitioned.select("fingerprint", inline(array(*segment_probes)))
    probes = _assign_buckets(
        probes.select("fingerprint", "mask", explode("flips").alias("flip"))
    )
    # Matching is symmetric, so only the fingerprint with the higher segment value needs to probe.
    probes = probes.filter(col("value") <= col("fingerprint").bitwiseAND(col("mask")))
    probes = _split_oversized_buckets(probes, max_distance, max_bucket_rows)
    probes = probes.select(
        *_BUCKET_KEYS, (col("flip") == 0).alias("is_entry"), "fingerprint"
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            yield pa.record_batch(
                list(_spanning_forest(*_find_verified_matches(buckets, max_distance))),
                ["a", "b"],
            )

    sorted_probes = probes.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, desc("is_entry")
    )
    return sorted_probes.mapInArrow(find_edges, "a bigint, b bigint")


def _assign_buckets(probes: DataFrame) -> DataFrame:
    flipped = col("fingerprint").bitwiseXOR(col("flip"))
    return probes.withColumn("value", flipped.bitwiseAND(col("mask")))


def _split_oversized_buckets(
    probes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Recursively split oversized buckets on `max_distance` + 1 segments of their unmasked bits.

    Any matching pair is identical in at least one segment. Buckets with too few unmasked bits are
    not split, since they can hold only a few distinct fingerprints.
    """
    splittable = probes.filter(BITS - bit_count("mask") > max_distance)
    bucket_sizes = splittable.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("rows"), bool_or(col("flip") == 0).alias("has_entry")
    )
    oversized_buckets = stage(
        bucket_sizes.filter(col("rows") > max_bucket_rows).drop("rows")
    )
    # Safe to collect: the number of possible masks depends on the parameters, not on the data.
    masks = [
        mask % 2**BITS
        for (mask,) in oversized_buckets.select("mask").distinct().collect()
    ]
    if not masks:
        return probes

    child_masks = (
        [mask | segment for segment in _split(~mask, max_distance + 1)]
        for mask in masks
    )
    child_masks = map_from_arrays(
        _long_array_literal(masks), array(*map(_long_array_literal, child_masks))
    )
    flagged = lookup_join(probes, oversized_buckets, _BUCKET_KEYS)
    rebucketed = flagged.filter("has_entry").withColumn(
        "mask", explode(child_masks[col("mask")])
    )
    rebucketed = stage(_assign_buckets(rebucketed).drop("has_entry"))
    unsplit = flagged.filter(col("has_entry").isNull()).drop("has_entry")
    return unsplit.unionByName(
        _split_oversized_buckets(rebucketed, max_distance, max_bucket_rows)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_bucket_start = run_starts(
            *(table[name].to_numpy() for name in _BUCKET_KEYS)
        )[-1]
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
        pending = table.slice(last_bucket_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_verified_matches(
    buckets: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints and both endpoints of each match as indices into them."""
    mask, value, is_entry, fingerprints = (
        column.to_numpy() for column in buckets.columns
    )
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    bucket_starts = run_starts(mask, value)
    probe_idx = np.arange(len(fingerprints))
    entry_idx = np.repeat(
        bucket_starts, np.diff(bucket_starts, append=len(fingerprints))
    )
    matches = []
    while len(probe_idx):
        # Index entries sort first in their bucket; compare each row with the entries before it.
        is_active = is_entry[entry_idx] & (entry_idx < probe_idx)
        probe_idx = probe_idx[is_active]
        entry_idx = entry_idx[is_active]
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_idx] ^ fingerprints[entry_idx]).view(np.uint64)
            )
            <= max_distance
        )
        matches.append(
            node_ids[np.stack([probe_idx[is_match], entry_idx[is_match]])].astype(
                np.int32
            )
        )
        entry_idx = entry_idx + 1
    return distinct, *np.concatenate(matches, axis=1)


def _spanning_forest(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-root node with the smallest node in its connected component."""
    root = np.arange(len(nodes), dtype=np.int32)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root][is_child]


def _single_bits(mask: int) -> list[int]:
    return [1 << i for i in range(BITS) if mask >> i & 1]


def _split(mask: int, num_segments: int) -> list[int]:
    bits = _single_bits(mask)
    offsets = [len(bits) * i // num_segments for i in range(num_segments + 1)]
    return [sum(bits[start:end]) for start, end in zip(offsets, offsets[1:])]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return every XOR pattern that flips at most `radius` bits of `mask`."""
    bits = _single_bits(mask)
    return [
        sum(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _long_literal(bits: int) -> Column:
    return lit(_to_signed(bits)).cast("long")


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str([_to_signed(bits) for bits in values])), "array<bigint>")
