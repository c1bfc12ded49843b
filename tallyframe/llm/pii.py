"""Detect PII in text using regex rules and a semi-Markov conditional random field (CRF).

The rules match the standard formats of four entity types, and their spans are always retained. The
CRF scores each candidate span as a whole, in context, and adds what the rules miss: obfuscated
email addresses, national phone numbers, shorter card numbers, account numbers, names and more.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyframe.columns import ColumnOrName
from tallyframe.llm.corpus import to_valid_utf8
from tallyframe.llm.models import broadcast_model
from tallyframe.llm.pii_examples import (
    Example,
    generate_synthetic_examples,
    sample_excerpts,
)
from tallyframe.llm.ragged import iter_chunk_slices
from tallyframe.llm.semi_crf import Candidates, TrainingBatch, SemiCrf, fit_semi_crf
from tallyframe.llm.span_features import (
    ANCHOR,
    Tokens,
    find_anchored_passages,
    luhn_sum,
)
from tallyframe.llm.spans import Rule, covered_by, find_matches, rows_containing

TRAINING_EXAMPLES = 6000
TRAINING_BATCH_SIZE = 100
CHUNK_BYTES = 2**20


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


# Emails require a domain, and numbers cannot start within a run of digits. Written this way, the
# rules find the same matches as naive patterns without rescanning long runs from every position.
BASE_RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda match: match[1],
        hint="@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        lambda match: all(float(octet) <= 255 for octet in match[0].split(".")),
        hint=r"\.[0-9]+\.[0-9]+\.[0-9]",
    ),
    Rule(
        "card",
        "[0-9](?:[ -]?[0-9])+",
        lambda match: 16 <= len(_extract_digits(match)) <= 19
        and luhn_sum(_extract_digits(match)) % 10 == 0,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)
BASE_KINDS = [rule.kind for rule in BASE_RULES]

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class EntityModel:
    """A semi-Markov CRF over the entity types in `kinds`, with a fixed size of 0.5 MB per type."""

    kinds: list[str]
    field: SemiCrf

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) entity spans for each text."""
        passages, origins = [], []
        for row in rows_containing(texts, ANCHOR):
            text = texts[row].as_py()
            for start, end in find_anchored_passages(text):
                passages.append(text[start:end])
                origins.append((row, start))
        tokens = Tokens(passages)
        entities = [[] for _ in range(len(texts))]
        for token_start, token_end, kind in self.field.decode(tokens.candidates()):
            row, offset = origins[
                np.searchsorted(tokens.bounds, token_start, side="right") - 1
            ]
            start = int(tokens.table["start"][token_start])
            end = int(tokens.table["end"][token_end - 1])
            entities[row].append((self.kinds[kind], offset + start, offset + end))
        return entities


def fit_entity_model(examples: Sequence[Example]) -> EntityModel:
    """Train on short texts in which every entity is labeled with a (kind, start, end) span."""
    extra_kinds = {kind for _, spans in examples for kind, _, _ in spans} - set(
        BASE_KINDS
    )
    kinds = [*BASE_KINDS, *sorted(extra_kinds)]
    batch_starts = range(0, len(examples), TRAINING_BATCH_SIZE)
    batches = [
        _build_training_batch(examples[start : start + TRAINING_BATCH_SIZE], kinds)
        for start in batch_starts
    ]
    return EntityModel(kinds, fit_semi_crf(batches, len(kinds)))


def fit_to_corpus(
    docs: DataFrame, text: ColumnOrName = "text", examples: int = TRAINING_EXAMPLES
) -> EntityModel:
    """Train on synthetic entities inserted into corpus excerpts, without manual labels.

    `examples` limits both the training set size and the number of excerpts collected.
    """
    return fit_entity_model(
        generate_synthetic_examples(sample_excerpts(docs, text, examples), examples)
    )


def with_personal_data(
    docs: DataFrame, model: EntityModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add or replace `personal_data`, an array of spans in `model.kinds` order, then by start.

    Each span has `kind`, `start`, `end` and `by_pattern`. Model spans contained in a regex match
    are dropped. Null and empty texts have no spans. Rows are processed independently, without a
    shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @arrow_udf(_SPANS_SCHEMA)
    def find_personal_data(texts: pa.Array) -> pa.Array:
        spans_by_row = []
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
            spans_by_row += _detect_spans(texts[chunk], model_broadcast.value)
        return pa.array(spans_by_row, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("personal_data", find_personal_data(to_valid_utf8(text)))


def _detect_spans(
    texts: pa.Array, model: EntityModel
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row = []
    for matches, entities in zip(find_matches(texts, BASE_RULES), model.find(texts)):
        spans = [(kind, *match.span(), True) for kind, match in matches]
        if entities:
            is_covered = covered_by(match.span() for _, match in matches)
            spans += [
                (*entity, False) for entity in entities if not is_covered(*entity[1:])
            ]
        spans_by_row.append(
            sorted(spans, key=lambda span: (model.kinds.index(span[0]), *span[1:]))
        )
    return spans_by_row


def _build_training_batch(
    examples: Sequence[Example], kinds: list[str]
) -> TrainingBatch:
    tokens = Tokens([text for text, _ in examples])
    gold_spans = []
    for (_, spans), token_start, token_end in zip(
        examples, tokens.bounds, tokens.bounds[1:]
    ):
        example_tokens = tokens.table[token_start:token_end]
        for kind, start, end in spans:
            token_indices = token_start + np.flatnonzero(
                (example_tokens["end"] > start) & (example_tokens["start"] < end)
            )
            if len(token_indices):
                gold_spans.append(
                    (
                        int(token_indices[0]),
                        int(token_indices[-1]) + 1,
                        kinds.index(kind),
                    )
                )
    candidates = Candidates(*map(np.concatenate, zip(*tokens.candidates())))
    return TrainingBatch(tokens.bounds, candidates, gold_spans)
