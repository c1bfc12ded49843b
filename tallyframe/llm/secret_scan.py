"""Detect secrets in text and classify them by how many repositories and owners contain them.

A key shared by many unrelated owners was copied from documentation or a test. A high-entropy key
with a single owner may be live, however many repositories contain it. Candidates are extracted in
one pass; after that only their hashes and offsets are stored or shuffled, never their plaintext.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyframe.columns import ColumnOrName, as_column
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.spans import Rule, covered_by, find_matches
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage

# Substrings that mark a value as a placeholder.
PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|password|your[_-]|xxxx|123456"
)
# Minimum entropy in bits per character for a live secret, and for a bare string to be a candidate.
LIVE_ENTROPY, RANDOM_ENTROPY = 2.5, 4.2


def _entropy(value: str) -> float:
    return -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )


def _is_random(match: re.Match) -> bool:
    is_mixed = all(
        len(re.findall(char_class, match[0])) >= 3
        for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return is_mixed and _entropy(match[0]) >= RANDOM_ENTROPY


# The span covers the whole match. The secret value is the capture group, if the pattern has one.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[1]) >= 6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published key and token formats, ordered from most to least specific.
EXTENDED_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)(?:-----END [A-Z ]+-----)?",
    ),
    Rule(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule(
        "jwt", r"\beyJ[\w.-]{30,}", lambda match: match[0].rstrip(".").count(".") == 2
    ),
    Rule("url", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    Rule("bearer", r"\bBearer ([\w.~+/=-]{20,})"),
    Rule("random", r"[A-Za-z0-9+/_-]{32,}={0,2}", _is_random),
)
BASE_KINDS = [rule.kind for rule in BASE_RULES]

_CANDIDATES_SCHEMA = "array<struct<kind: string, start: int, end: int, hash: string, looks_live: boolean>>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "hash": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def scan_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    *,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    owner_threshold: int = 3,
    repository_threshold: int = 10,
) -> DataFrame:
    """Return each row's `key` and its `secrets`, sorted by start offset and then by rule order.

    Each secret has `kind`, `start`, `end`, its SHA-256 `hash`, the distinct counts of
    `repositories` and `owners` that contain it across the corpus, and a `verdict`:

    - `example`: meets `owner_threshold`, or has multiple owners and meets `repository_threshold`;
    - `placeholder`: has low entropy, or matches the placeholder pattern;
    - `live`: anything else.

    Null and empty texts have no secrets. All null owners count as one, as do an owner's null
    repositories. Duplicate rows are preserved and do not affect the counts.
    """
    find_candidates_udf = arrow_udf(_find_candidates, _CANDIDATES_SCHEMA)
    scanned_df = docs.select(
        col(key),
        as_column(repository),
        as_column(owner),
        find_candidates_udf(to_valid_utf8(text)),
    ).toDF("key", "repository", "owner", "candidates")
    # Materialize the row IDs so that they stay stable across task retries.
    scanned_df = stage(scanned_df.withColumn("row", monotonically_increasing_id()))
    candidates_df = scanned_df.select(
        "row", "repository", "owner", posexplode("candidates")
    )
    candidates_df = candidates_df.select("row", "repository", "owner", "pos", "col.*")

    is_shared = (col("owners") > 1) & (col("repositories") >= repository_threshold)
    verdict = (
        when((col("owners") >= owner_threshold) | is_shared, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified_df = lookup_join(
        candidates_df, stage(_count_owners_and_repositories(candidates_df)), "hash"
    ).withColumn("verdict", verdict)
    secret = struct("kind", "start", "end", "hash", "repositories", "owners", "verdict")
    sorted_secrets = sort_array(collect_list(struct("pos", secret.alias("secret"))))
    secrets_df = classified_df.groupBy("row").agg(
        sorted_secrets["secret"].alias("secrets")
    )
    joined_df = scanned_df.select("row", "key").join(secrets_df, "row", "left")
    return joined_df.select(
        col("key").alias(key), coalesce("secrets", array()).alias("secrets")
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Return exact distinct counts per hash, pre-aggregating before each shuffle to avoid skew."""
    distinct_df = candidates_df.select("hash", "owner", "repository").distinct()
    owner_counts_df = distinct_df.groupBy("hash", "owner").count()
    return owner_counts_df.groupBy("hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    matches_by_row = find_matches(texts, BASE_RULES)
    for rule in EXTENDED_RULES:
        for row_matches, new_matches in zip(
            matches_by_row, find_matches(texts, [rule])
        ):
            if new_matches:
                is_covered = covered_by(match.span() for _, match in row_matches)
                row_matches += [
                    (kind, match)
                    for kind, match in new_matches
                    if not is_covered(*match.span())
                ]
    sorted_matches = (
        sorted(matches, key=lambda entry: entry[1].start())
        for matches in matches_by_row
    )
    candidates = [
        [_build_candidate(*entry) for entry in matches] for matches in sorted_matches
    ]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _build_candidate(kind: str, match: re.Match) -> tuple[str, int, int, str, bool]:
    value = "".join(match[match.lastindex or 0].split()).rstrip(".")
    looks_live = _entropy(value) >= LIVE_ENTROPY and not re.search(PLACEHOLDER, value)
    return kind, *match.span(), hashlib.sha256(value.encode()).hexdigest(), looks_live
