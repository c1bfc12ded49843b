"""Exact deduplication with skew-resistant salted aggregation, using built-in Spark expressions.

Duplicates are aggregated in three stages: map-side, per salt, and across salts. Even a text that
makes up a third of the corpus is therefore shuffled to any one task only a few times. The full text
is part of the grouping key at every stage, so a hash collision never merges different documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    max_by,
    sha2,
    spark_partition_id,
    substring,
    to_json,
    xxhash64,
)

from tallyframe.columns import ColumnOrName, record
from tallyframe.llm.corpus import coalesce_empty, unwrap_rows, wrap_rows
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.sizing import shuffle_partitions
from tallyframe.plans.staging import stage, stage_with_count


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `key`, `keep_id`, `group_size`, `kept` and the text's `digest` for every row.

    The largest key in each group of identical texts is kept. Pass an expression as `text` to
    compare normalized text. Null text is treated as empty, and null keys rank lowest. Identical
    rows each count towards `group_size` and get the same `kept` value.
    """
    rows = docs.select(col(key).alias("id"), coalesce_empty(text).alias("text"))
    rows = rows.withColumn("digest", digest(col("text")))
    groups = stage(
        _aggregate_duplicates(
            rows.withColumn("winner", col("id")), F.max("winner")
        ).drop("text")
    )
    doc_digests = stage(rows.drop("text"))

    collisions = (
        groups.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    collisions, collision_count = stage_with_count(collisions)
    if collision_count:
        # Only rows with a hash collision need the full text in the join key.
        colliding_rows = stage(
            lookup_join(rows, collisions, "digest", "semi", sample_from=doc_digests)
        )
        colliding_groups = stage(
            _aggregate_duplicates(
                colliding_rows.withColumn("winner", col("id")), F.max("winner")
            )
        )
        assignments = lookup_join(
            doc_digests,
            stage(groups.join(collisions, "digest", "anti")),
            "digest",
            "inner",
        )
        assignments = assignments.unionByName(
            lookup_join(colliding_rows, colliding_groups, ["digest", "text"]).drop(
                "text"
            )
        )
    else:
        assignments = lookup_join(doc_digests, groups, "digest")
    return assignments.select(
        col("id").alias(key),
        col("winner").alias("keep_id"),
        col("copies").alias("group_size"),
        col("id").eqNullSafe(col("winner")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate by text without a join, keeping the full row with the largest key.

    Null text is treated as empty, and null keys rank lowest. Identical rows collapse to one. Ties
    on the key are broken by a hash of the other columns, so the result is deterministic.
    """
    rows = wrap_rows(docs, id=key, text=coalesce_empty(text))
    # The text is already in the grouping key. Blank it, preserving nulls, to shuffle it only once.
    payload = col("row").withField(text, substring(col("row")[text], 1, 0))
    candidate = record(
        rank=record(id="id", tie=xxhash64(to_json(payload))), row=payload
    )
    rows = rows.select(
        "text", sha256(col("text")).alias("digest"), candidate.alias("winner")
    )
    groups = _aggregate_duplicates(rows, max_by("winner", "winner.rank"))
    row = col("winner.row")
    return unwrap_rows(
        groups.select(row.withField(text, concat(row[text], "text")).alias("row"))
    )


def _aggregate_duplicates(df: DataFrame, winner_agg: Column) -> DataFrame:
    """Return each distinct text with its `digest`, selected `winner` and number of `copies`.

    The map-side stage is the partial aggregation of the first `groupBy`. The result does not depend
    on how salts are assigned.
    """
    num_salts = math.isqrt(shuffle_partitions(df.sparkSession)) + 1
    salted = df.withColumn("salt", spark_partition_id() % num_salts)
    partial_groups = salted.groupBy("digest", "salt", "text").agg(
        winner_agg.alias("winner"), count("*").alias("copies")
    )
    return partial_groups.groupBy("digest", "text").agg(
        winner_agg.alias("winner"), F.sum("copies").alias("copies")
    )
