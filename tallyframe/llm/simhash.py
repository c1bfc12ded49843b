"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated first, so any number of exact copies becomes a single node.
Multi-index hashing finds edges between distinct fingerprints, and each connected component is a
group of near-duplicates.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64
from xxhash import xxh64_intdigest

from tallyframe.columns import ColumnOrName, record
from tallyframe.llm.components import connected_components
from tallyframe.llm.corpus import coalesce_empty, unwrap_rows, wrap_rows
from tallyframe.llm.hamming import BITS, spanning_links
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# The largest count that fits in a 16-bit counter, which NumPy sums fastest.
MAX_VOTES_PER_BATCH = 2**16 - 1


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a fingerprint of the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(coalesce_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, 64-bit `fingerprint` and `component_id`.

    `component_id` is the smallest key in the row's connected component. A null or blank text has
    fingerprint 0, which is matched like any other. Duplicate rows are preserved. A row with a null
    key can connect other rows, but never supplies the component ID.
    """
    hashed_df = stage(
        docs.select(key, simhash(text, shingle_words)).toDF("id", "fingerprint")
    )
    fingerprints_df = _assign_component_roots(hashed_df, max_distance)
    component_ids_df = stage(
        fingerprints_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labels_df = stage(
        lookup_join(fingerprints_df, component_ids_df, "root").select(
            "fingerprint", "component_id"
        )
    )
    labelled_df = lookup_join(hashed_df, labels_df, "fingerprint")
    return labelled_df.select(col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest key in each group of `near_duplicate_groups`.

    Null keys sort last. Rows with the same key but different text are separate documents. Of rows
    with the same key and text, at most one is kept.
    """
    row_id = record(
        is_null=col(key).isNull(), key=key, content=xxhash64(coalesce_empty(text))
    )
    hashed_df = stage(
        docs.select(row_id, simhash(text, shingle_words)).toDF("id", "fingerprint")
    )
    canonical_ids_df = (
        _assign_component_roots(hashed_df, max_distance)
        .groupBy("root")
        .agg(F.min("id").alias("id"))
    )
    deduplicated_df = wrap_rows(docs, id=row_id).dropDuplicates(["id"])
    return unwrap_rows(deduplicated_df.join(canonical_ids_df, "id", "semi"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), MAX_VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + MAX_VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_component_roots(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest `id` and its component's `root`."""
    fingerprints_df = stage(
        hashed_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    # This segment count limits the Hamming search radius per segment to at most one bit.
    edges_df = spanning_links(
        fingerprints_df, max_distance, segments=max_distance // 2 + 1
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    return stage(joined_df.withColumn("root", coalesce("root", "fingerprint")))
