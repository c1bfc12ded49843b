"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

A document is a bag of lowercased words weighted by term frequency. Two signatures match at a given
position with probability equal to the weighted Jaccard similarity of the bags: the sum of the
minimum weights over the sum of the maximum weights. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    exp,
    floor,
    format_string,
    get,
    lit,
    ln,
    lower,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyframe.columns import ColumnOrName, Names, as_names
from tallyframe.llm.corpus import coalesce_empty, split_words
from tallyframe.plans.staging import with_column_evaluated_once

NUM_SAMPLES = 32


def weighted_signatures(
    docs: DataFrame,
    keys: Names = "doc_id",
    text: ColumnOrName = "text",
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `keys` and `signature`, an array of `samples` 32-bit integers.

    Terms are aggregated map-side, so only signatures are shuffled. Null texts and texts with no
    words get the same signature. Rows with identical keys and text collapse to one, and null keys
    are grouped like any other value.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    key_aliases = {f"key_{i}": name for i, name in enumerate(as_names(keys))}
    texts = docs.select(
        *(col(name).alias(alias) for alias, name in key_aliases.items()),
        coalesce_empty(text).alias("text"),
    )
    terms = _term_frequencies(
        with_column_evaluated_once(texts, "content", xxhash64("text")), seed
    )
    # A draw depends only on the term and its quantized weight, so the minimum identifies the sample.
    min_hashes = [
        F.hash(F.min(_draw(col("term"), col("weight"), k))) for k in range(samples)
    ]
    signatures = terms.groupBy(*key_aliases, "content").agg(
        array(*min_hashes).alias("signature")
    )
    return signatures.select(
        *(col(alias).alias(name) for alias, name in key_aliases.items()), "signature"
    )


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of positions at which two signatures match."""
    matches = zip_with(left, right, lambda a, b: a == b)
    return size(array_remove(matches, False)) / size(left)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Format a signature as eight lowercase hex digits per sample."""
    hex_values = transform(signature, lambda value: format_string("%08x", value))
    return array_join(hex_values, "")


def _term_frequencies(texts: DataFrame, seed: int) -> DataFrame:
    """Return a row per distinct word in each text, by run-length encoding sorted word hashes."""
    hashes = transform(
        split_words(lower("text")), lambda word: xxhash64(lit(seed), word)
    )
    df = with_column_evaluated_once(texts, "terms", sort_array(hashes))
    terms = col("terms")
    indices = sequence(lit(0), size(terms))
    run_offsets = F.filter(
        indices, lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1))
    )
    df = with_column_evaluated_once(df, "edges", run_offsets)
    run_ends = F.slice("edges", 2, size("edges"))
    runs = df.select("*", posexplode_outer(run_ends).alias("run", "end"))
    run_start = get("edges", "run")
    return runs.withColumns(
        {"term": get(terms, run_start), "weight": col("end") - run_start}
    )


def _draw(term: Column, weight: Column, sample_idx: int) -> Column:
    """Compute the term's draw c / exp(r (t + 1 - b)), where t = floor(ln(weight) / r + b).

    r and c follow Gamma(2, 1) and b is uniform. Setting r = -ln(u v) and b = ln(u) / ln(u v) for
    uniform u and v gives exactly that distribution and simplifies the draw to c v (u v)^t. Most
    words occur once, in which case t is 0 and needs no logarithm.
    """
    hash_a, hash_b = (xxhash64(term.bitwiseXOR(2 * sample_idx + i)) for i in (0, 1))
    u = _hash_to_uniform(hash_b, 0, 32)
    v = _hash_to_uniform(hash_a, 0, 32)
    c = -ln(_hash_to_uniform(hash_a, 32, 16) * _hash_to_uniform(hash_a, 48, 16))
    r = -ln(u * v)
    t = floor(ln(weight / u) / r)
    return c * v * when(weight * v < 1, 1.0).otherwise(exp(-r * t))


def _hash_to_uniform(hash_value: Column, shift: int, width: int) -> Column:
    """Map a bit field of a hash to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(hash_value, shift).bitwiseAND(2**width - 1) + 0.5
    ) * 2.0**-width
