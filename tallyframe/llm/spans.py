"""Regex matching, formatting and redaction of typed text spans.

A span is a struct with at least `kind`, `start` and `end` (exclusive). Offsets are in code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    make_valid_utf8,
    size,
    sort_array,
    transform,
)

from tallyframe.columns import ColumnOrName, record


@dataclass(frozen=True)
class Rule:
    """A rule that finds the leftmost, non-overlapping matches of `pattern`.

    A match rejected by `accepts` is not retried. `hint` is an RE2 prefilter that must match every
    text containing a match, and defaults to `pattern`.
    """

    kind: str
    pattern: str
    accepts: Callable[[re.Match], object] = bool
    hint: str | None = None


def rows_containing(texts: pa.Array, pattern: str) -> list[int]:
    """Return the matching row indices from one fast Arrow scan, so Python can skip the rest."""
    mask = pc.match_substring_regex(texts, pattern)
    return np.flatnonzero(mask.to_numpy(zero_copy_only=False)).tolist()


def find_matches(
    texts: pa.Array, rules: Iterable[Rule]
) -> list[list[tuple[str, re.Match]]]:
    """Return the accepted (kind, match) pairs for each text, in rule order."""
    matches_by_row = [[] for _ in range(len(texts))]
    for rule in rules:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row_idx in rows_containing(texts, rule.hint or rule.pattern):
            matches = filter(rule.accepts, pattern.finditer(texts[row_idx].as_py()))
            matches_by_row[row_idx] += [(rule.kind, match) for match in matches]
    return matches_by_row


def covered_by(ranges: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Return a predicate that checks whether (start, end) is contained in any single range."""
    ranges = sorted(ranges)
    max_ends = [-1, *accumulate((end for _, end in ranges), max)]
    return lambda start, end: max_ends[bisect_left(ranges, (start + 1,))] >= end


def count_of_kind(spans: ColumnOrName, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def span_listing(spans: ColumnOrName) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact_spans(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged."""

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.tolist(), span_lists.tolist()), pa.string())

    span_structs = transform(
        spans, lambda s: record(start=s["start"], end=s["end"], kind=s["kind"])
    )
    return redact(make_valid_utf8(text), sort_array(span_structs))


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not (text and spans):
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
