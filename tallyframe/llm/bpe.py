"""Vectorized byte-pair encoding (BPE) for batches of texts.

Texts are split into words, and each distinct word into pre-tokens. The distinct pre-tokens are
concatenated into one flat symbol array. Each pass merges the lowest-ranked pair of every pre-token
in a few vectorized operations. The symbols left when no merge applies are the tokens.

A sequence needs one pass per distinct merge rank, so pre-tokens are first split between bytes that
no merge rule joins. This does not change the output and saves thousands of passes on very long
words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tallyframe.llm.ragged import lengths_to_offsets, flatten_to_bytes, run_starts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Bytes of text encoded per chunk. Larger chunks deduplicate more words but use more memory.
CHUNK_BYTES = 3 * 2**20

# Supported pre-tokenizer patterns: the first drops whitespace, the second keeps it before a word.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Anything but printable ASCII and the Latin and Cyrillic letters stable across Unicode versions.
UNCOMMON_CHAR_PATTERN = r"[^\t\n\r -~\x{C0}-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}]"

_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_NO_MERGE = np.iinfo(np.int32).max
# This byte is invalid in UTF-8, so special tokens prefixed with it cannot collide with text.
_SPECIAL_TOKEN_MARKER = b"\xff"


class BytePairEncoder:
    """Gives the ids that the `tokenizers` library gives for a byte-level BPE file.

    No token is added, and the string of a special token inside a text is that one token. `path`
    defaults to `DEFAULT_TOKENIZER` in the folder named by the variable TOKENIZER_DIR. The file is
    read where the job is submitted; the encoder's size is that of the vocabulary.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._split = regex.compile(_split_pattern(config))
        self._lowers = {"type": "Lowercase"} in _steps(config["normalizer"])

        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        byte_chars = _bytes_to_unicode()
        self._letter_bytes = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self._inner_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars], np.int32
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._merged_ids = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._joinable = np.zeros((256, 256), bool)
        for a, b in merges:
            self._joinable[
                self._letter_bytes[ord(a[-1])], self._letter_bytes[ord(b[0])]
            ] = True
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        pre_tokens = self._pre_tokens(words.dictionary)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        )

        # Prepend the special tokens so that they get the first dictionary indices.
        special_tokens = [
            _SPECIAL_TOKEN_MARKER + token.encode() for token in self._specials
        ]
        pre_tokens = pa.array(
            [*special_tokens, *chain.from_iterable(pre_tokens)], pa.large_binary()
        )
        pre_tokens = pre_tokens.dictionary_encode()
        ids, lengths = self._merge(
            *flatten_to_bytes(pre_tokens.dictionary[len(special_tokens) :])
        )
        ids = np.concatenate([np.fromiter(self._specials.values(), np.int32), ids])
        lengths = np.concatenate([np.ones(len(special_tokens), np.int64), lengths])

        ids_by_pre_token = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), ids
        )
        ids_by_word = _concat_lists(
            ids_by_pre_token.take(pre_tokens.indices[len(special_tokens) :]),
            word_offsets,
        )
        return _concat_lists(ids_by_word.take(words.indices), text_offsets)

    def _pre_tokens(self, words: pa.Array) -> list[list[str] | list[bytes]]:
        """Pre-tokenize by regex, using `tokenizers` for uncommon characters and special tokens."""
        normalized = pc.utf8_lower(words) if self._lowers else words
        pre_tokens = list(
            map(self._split.findall, normalized.to_numpy(zero_copy_only=False))
        )
        needs_fallback = pc.match_substring_regex(
            words, f"{UNCOMMON_CHAR_PATTERN}|{self._special}"
        )
        for i in np.flatnonzero(needs_fallback.to_numpy(zero_copy_only=False)):
            pre_tokens[i] = list(self._unusual_pre_tokens(words[i].as_py()))
        return pre_tokens

    def _unusual_pre_tokens(self, word: str) -> Iterator[bytes]:
        for part in re.split(f"({self._special})", word):
            if part in self._specials:
                yield _SPECIAL_TOKEN_MARKER + part.encode()
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield pre_token.translate(self._letter_bytes).encode("latin-1")

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges and return the flat token IDs and the token count per pre-token."""
        last_idx = offsets[1:] - 1
        symbols = self._inner_ids[data]
        symbols[last_idx] = self._final_ids[data[last_idx]]
        is_seq_start = np.ones(len(data) + 1, bool)
        is_seq_start[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_seq_start[offsets] = True
        byte_seq_ids = np.cumsum(is_seq_start, dtype=np.int32)
        seq_ids = byte_seq_ids[:-1]
        ranks = self._ranks(symbols, seq_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], seq_ids[:0])]
        while len(symbols):
            starts = run_starts(seq_ids)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], seq_ids[~is_active]))

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_idx] = self._merged_ids[ranks[pair_idx]]
            ranks[pair_idx] = -1
            is_active[pair_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            seq_ids = seq_ids[active_idx]
            ranks = ranks[active_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([merged_idx, merged_idx[merged_idx > 0] - 1])
            ranks[stale_idx] = self._ranks(symbols, seq_ids, stale_idx)
        symbols, seq_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(seq_ids, kind="stable")
        return symbols[order], np.diff(
            np.searchsorted(seq_ids[order], byte_seq_ids[offsets])
        )

    def _ranks(
        self, symbols: np.ndarray, seq_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index, or `_NO_MERGE` if none."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        )
        is_mergeable = (
            (ranks >= 0)
            & (right_idx > left_idx)
            & (seq_ids[left_idx] == seq_ids[right_idx])
        )
        return np.where(is_mergeable, ranks, _NO_MERGE).astype(np.int32)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offsets into that array."""
    data, text_offsets = flatten_to_bytes(texts)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Multi-byte spaces end in bytes 0x80 to 0xAF, and a whitespace run must not be split.
    is_boundary[1:-1] &= (
        (data[:-1] < 0x80) | (data[:-1] > 0xAF) | _is_two_byte_char_end(data)[:-1]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _is_two_byte_char_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each character from U+00C0 to U+07FF, a range with no whitespace."""
    prev_byte = np.roll(data, 1)
    return (prev_byte >= 0xC3) & (prev_byte <= 0xDF)


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, where pairs overlap (e.g. a repeated symbol)."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    return pair_idx[(pair_idx - run_start) & 1 == 0]


def _concat_lists(
    lists: pa.LargeListArray, group_offsets: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )


def _bytes_to_unicode() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _steps(stage_config: dict | None) -> list[dict]:
    if stage_config is None:
        return []
    return (
        stage_config.get("normalizers")
        or stage_config.get("pretokenizers")
        or [stage_config]
    )


def _split_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex, rejecting configs that would be encoded incorrectly."""
    model = config["model"]
    normalizers = _steps(config["normalizer"])
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(re.search(r"\s", token["content"]))
    allowed_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    match _steps(config["pre_tokenizer"]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = BYTE_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_SPLIT
        ):
            allowed_normalizers.append(_WHITESPACE_NORMALIZER)
        case _:
            pattern = None
    is_supported = not any(unsupported_options) and all(
        step in allowed_normalizers for step in normalizers
    )
    if not (pattern and is_supported and model["type"] == "BPE"):
        raise ValueError(
            "Only byte-level BPE tokenizers that split at words are supported"
        )
    return pattern
