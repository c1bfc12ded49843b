"""Candidate span generation and span-level features for PII detection.

An entity is at most `MAX_TOKENS` and `MAX_CHARS` long, fits on one line, and contains an anchor: a
digit, an at sign, or a capital letter after a title. Text far from every anchor cannot be part of
an entity, so only the passages around anchors need a lattice.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from tallyframe.llm.ragged import lengths_to_offsets
from tallyframe.llm.semi_crf import FEATURE_BITS, Candidates

MAX_TOKENS, MAX_CHARS, CONTEXT_CHARS = 16, 72, 32
# The anchor is the last character of a match.
ANCHOR = r"[0-9@]|[\[(](?:at|AT)[\])]|\b(?:Mrs?|Ms|Dr|Prof|Dear|[Nn]ame is|[Nn]ame:)\.? [A-Z]"
TOKENS_PER_BATCH = 4096

_TOKEN = re.compile(r"(\s*)([^\W_]+|\S)")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each digit's contribution to the Luhn sum when it is in a doubled position.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_FIELDS = """start end word shape outline gap is_word is_anchor digits letters dots ats oversize
    luhn shifted_luhn""".split()


def luhn_sum(digits: str) -> int:
    return sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )


def find_anchored_passages(text: str) -> list[list[int]]:
    """Return the start and end offsets of the windows around anchors, merging any that overlap."""
    radius, passages = MAX_CHARS + CONTEXT_CHARS, []
    for anchor in re.finditer(ANCHOR, text, re.ASCII):
        if passages and anchor.end() - radius <= passages[-1][1]:
            passages[-1][1] = anchor.end() + radius
        else:
            passages.append([max(anchor.end() - radius, 0), anchor.end() + radius])
    return passages


class Tokens:
    """The concatenated tokens of several passages. Each passage ends with an empty sentinel token.

    A token is an alphanumeric run or any other single character. `table` has one row per token,
    and `bounds` holds the passage offsets into it.
    """

    def __init__(self, passages: Sequence[str]):
        dtype = np.dtype([(name, np.uint32) for name in _FIELDS])
        tables = [
            np.fromiter(_iter_token_attributes(passage), dtype) for passage in passages
        ]
        self.table = np.concatenate([np.empty(0, dtype), *tables])
        self.bounds = lengths_to_offsets([len(table) for table in tables])

    def candidates(self) -> Iterator[Candidates]:
        """Yield all valid candidate spans in batches of bounded size."""
        for offset in range(0, len(self.table), TOKENS_PER_BATCH):
            num_tokens = min(TOKENS_PER_BATCH, len(self.table) - offset)
            # The table ends with a sentinel, so wrapping around puts one before the first token.
            window = self.table.take(
                range(offset - 3, offset + num_tokens + MAX_TOKENS + 2), mode="wrap"
            )
            token_attrs = {name: window[name].astype(np.uint64) for name in _FIELDS}
            starts, ends, features = map(
                np.concatenate, zip(*_generate_candidate_spans(token_attrs, num_tokens))
            )
            yield Candidates(starts + offset - 3, ends + offset - 3, features)


def _iter_token_attributes(passage: str) -> Iterator[tuple[int, ...]]:
    anchor_ends = (anchor.end() for anchor in re.finditer(ANCHOR, passage, re.ASCII))
    anchor_end = 0
    for match in _TOKEN.finditer(passage.rstrip()):
        (start, end), whitespace, token = match.span(2), match[1], match[2]
        while anchor_end <= start:
            anchor_end = next(anchor_ends, len(passage) + 1)
        is_number = token.isascii() and token.isdigit()
        digits = token if is_number else ""
        if is_number:
            coarse_shape, shape = "9", f"9x{len(token)}"
        elif token.isalpha():
            coarse_shape, shape = "a", (
                "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
            )
        else:
            coarse_shape, shape = ("a", "a9") if token.isalnum() else (token, token)
        yield (
            *(start, end),
            *(
                zlib.crc32(form.encode())
                for form in (token.lower(), shape, coarse_shape)
            ),
            2 if "\n" in whitespace else int(bool(whitespace) or not start),
            *(token.isalnum(), anchor_end <= end),
            *(len(digits), coarse_shape == "a", token == ".", token == "@"),
            len(digits) > 3 or int(digits or 0) > 255,
            *(luhn_sum(digits) % 10, luhn_sum(digits + "0") % 10),
        )
    yield (len(passage), len(passage), 0, 0, 0, 2, *[0] * 9)


def _generate_candidate_spans(
    token_attrs: dict[str, np.ndarray], num_tokens: int
) -> Iterator[Candidates]:
    """Yield spans of increasing width from the `num_tokens` tokens after three context tokens."""
    first = np.arange(3, 3 + num_tokens)
    sum_fields = ("digits", "letters", "dots", "ats", "oversize", "is_anchor")
    span_attrs = {
        name: np.zeros(num_tokens, np.uint64)
        for name in (*sum_fields, "shape", "outline", "gap", "luhn")
    }
    is_valid = token_attrs["end"][first] > token_attrs["start"][first]
    for width in range(1, MAX_TOKENS + 1):
        last = first + width - 1
        gap = token_attrs["gap"][last] * np.uint64(width > 1)
        is_valid &= (gap < 2) & (
            token_attrs["end"][last] <= token_attrs["start"][first] + MAX_CHARS
        )
        for name in sum_fields:
            span_attrs[name] = span_attrs[name] + token_attrs[name][last]
        for name in ("shape", "outline"):
            span_attrs[name] = _mix_hash(span_attrs[name], gap, token_attrs[name][last])
        span_attrs["gap"] = span_attrs["gap"] + gap
        # Appending an odd number of digits flips which of the previous digits are doubled.
        prev_sums = span_attrs["luhn"], span_attrs.get(
            "shifted_luhn", span_attrs["luhn"]
        )
        flips_parity = token_attrs["digits"][last] % 2 == 1
        span_attrs["luhn"] = (
            np.where(flips_parity, *prev_sums[::-1]) + token_attrs["luhn"][last]
        )
        span_attrs["shifted_luhn"] = (
            np.where(flips_parity, *prev_sums) + token_attrs["shifted_luhn"][last]
        )

        indices = np.flatnonzero(
            is_valid
            & (span_attrs["is_anchor"] > 0)
            & (token_attrs["is_word"][last] > 0)
        )
        candidate_attrs = {name: values[indices] for name, values in span_attrs.items()}
        yield Candidates(
            first[indices],
            last[indices] + 1,
            _hash_features(token_attrs, candidate_attrs, first[indices], last[indices]),
        )


def _hash_features(
    token_attrs: dict[str, np.ndarray],
    span_attrs: dict[str, np.ndarray],
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    word, shape, coarse_shape, gap = (
        token_attrs[name] for name in ("word", "shape", "outline", "gap")
    )
    width = (last - first).astype(np.uint64)
    letters = np.minimum(span_attrs["letters"], 3)
    spaces = np.minimum(span_attrs["gap"], 6)
    # A sentinel token hashes to 0, which masks context from the previous passage.
    prev_word_2 = word[first - 2] * (word[first - 1] != 0)
    prev_word_3 = word[first - 3] * (prev_word_2 != 0)
    left_context = (gap[first] == 0, coarse_shape[first - 1], gap[first - 1] == 0)
    right_context = (gap[last + 1] == 0, coarse_shape[last + 1], gap[last + 2] == 0)
    templates = [
        (span_attrs["shape"],),
        (span_attrs["outline"],),
        (width, spaces),
        (span_attrs["digits"], letters),
        (span_attrs["luhn"] % 10 == 0, span_attrs["digits"] >= 13, letters),
        (span_attrs["oversize"] > 0, span_attrs["dots"], letters, spaces > 0),
        (span_attrs["ats"], span_attrs["dots"] > 0, spaces),
        (shape[first], shape[last], spaces > 0),
        (word[last],),
        (word[first],),
        left_context,
        right_context,
        (gap[first] == 0, gap[last + 1] == 0, shape[last + 1]),
        (word[first - 1],),
        (prev_word_2,),
        (prev_word_3, prev_word_2),
    ]
    hashes = [
        _mix_hash(np.full(len(first), seed, np.uint64), *template)
        for seed, template in enumerate(templates, 1)
    ]
    return (np.stack(hashes, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _mix_hash(state: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    for part in parts:
        state = state * _HASH_MULTIPLIER + part
        state = (state ^ state >> np.uint64(29)) * _HASH_MULTIPLIER
    return state
